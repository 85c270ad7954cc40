"""Conversation repair: the edits are those of an exhaustive search.  All turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from boutique.llm.conversations import Turn, audit_conversations, edited, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def plain_repair(turns):
    """Cost, edits and role initials of the cheapest sound conversation, by trying edits in order of cost."""
    queue = [(0, "", "", 0)]
    while True:
        cost, edits, roles, at = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits, roles
        if roles and not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 2, edits + "I", roles + role, at))
        if at < len(turns):
            initial, fault = turns[at].role[:1], turns[at].fault
            heapq.heappush(queue, (cost + 3, edits + "D", roles, at + 1))
            if fault not in ("blank", "duplicate"):
                broken = fault == "truncated"
                heapq.heappush(queue, (cost + broken, edits + "K", roles + (initial or "?"), at + 1))
                for role in "ua":
                    heapq.heappush(queue, (cost + 2 + broken, edits + "R", roles + role, at + 1))


def drawn_turns(draw, length):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    faults = [None, None, None, "truncated", "blank", "duplicate"]
    return [Turn(i, draw.choice(roles), f"text {i}", draw.choice(faults)) for i in range(length)]


def test_edits_equal_an_exhaustive_search():
    draw = random.Random(7)
    for _ in range(300):
        turns = drawn_turns(draw, draw.randint(1, 6))
        edits = list(edited(turns))
        cost, kinds, roles = plain_repair(turns)
        assert (sum(edit.cost for edit in edits), "".join(edit.kind for edit in edits)) == (cost, kinds)
        assert "".join(edit.role[0] for edit in edits if edit.role) == roles


def plain_shortest(turns):
    """As above for long conversations: cost and least edits per last role, turn by turn."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def inserted(paths):
        for _ in range(4):
            for state, (cost, edits) in list(paths.items()):
                longer = (cost + 2, edits + "I")
                paths[follows[state]] = min(longer, paths.get(follows[state], longer))
        return paths

    for turn in turns:
        following = defaultdict(list)
        for state, (cost, edits) in best.items():
            following[state].append((cost + 3, edits + "D"))
        if turn.fault not in ("blank", "duplicate"):
            broken = turn.fault == "truncated"
            for state, (cost, edits) in inserted(dict(best)).items():
                following[follows[state]].append((cost + 2 + broken, edits + "R"))
                following[state].append((cost + 3, edits + "D"))
                initial = turn.role[:1]
                if initial == follows[state] or (initial, state) == ("s", ""):
                    following[initial].append((cost + broken, edits + "K"))
        best = {state: min(paths) for state, paths in following.items()}
    closed = inserted(dict(best))
    return min(closed[state] for state in ("", "a") if state in closed)


def test_long_conversations_are_repaired_as_a_whole():
    draw = random.Random(8)
    for length in (11, 12, 13, 24, 25, 60, 300):
        for _ in range(5):
            turns = drawn_turns(draw, length)
            edits = list(edited(turns))
            assert (sum(edit.cost for edit in edits), "".join(edit.kind for edit in edits)) == plain_shortest(turns)


def test_a_long_run_of_blank_turns_is_deleted():
    turns = [Turn(0, "user", "Hi.", None)] + [Turn(i, "user", " ", "blank") for i in range(1, 5000)]
    assert "".join(edit.kind for edit in edited(turns)) == "K" + "D" * 4999 + "I"


def test_audit_of_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hello!", "x"),
        (2, 5, "user", "One.", "x"), (2, 2, "user", "Two", "x"), (2, 5, "user", "One.", "x"),
        (3, None, None, None, "x"), (3, None, "user", "　", "x"),
        (None, 1, "assistant", "Lost.", "x"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, repeated string").repartition(3)
    found = {row.conv_id: tuple(row)[1:] for row in audit_conversations(table).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello?", "assistant:Hello!"))
    # Turns 2, 5 and 5: kept, given the other role, and a repeat.
    assert found[2] == (2, 0, 1, 1, 2, 6, "KRD", digest("user:Two", "assistant:One."))
    # An ideographic space is no white space here, so that turn breaks off.
    assert found[3] == (0, 1, 0, 1, 1, 6, "DD", digest())
    assert found[None] == (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Lost."))

    repaired = repair_conversations(table).orderBy("conv_id", "position").collect()
    assert [tuple(row)[1:] for row in repaired if row.conv_id == 2] == [(0, "K", "user", "Two"), (1, "R", "assistant", "One.")]
    assert audit_conversations(table.limit(0)).collect() == []
