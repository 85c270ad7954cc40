"""Near-duplicate groups against a comparison of all pairs."""

import random

from boutique.llm.near_duplicates import near_duplicates
from boutique.llm.tables import connected_components


def brute_force(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").translate({i: i + 32 for i in range(65, 91)}).split()
        shingles = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
        sets[doc_id] = shingles
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_rows():
    """Invented texts: originals with copies that are edited more and more, exact copies, and odd rows."""
    draw = random.Random(1)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = []
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.randint(20, 400))
        for copy in range(8):
            words = list(base)
            for _ in range(copy * len(base) // 90):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            rows.append(" ".join(words))
        rows.append(" ".join(base).upper())
    rows += [None, "", "  \n", "one", "ONE", "one two", "é è", "É è", "x " * 5000, "x " * 4000]
    draw.shuffle(rows)
    return list(enumerate(rows, 1))


def test_same_groups_as_all_pairs(spark):
    rows = made_up_rows()
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert len(found) == len(rows)


def test_empty_table_extra_columns_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, u long, component_id string")
    assert near_duplicates(empty).collect() == []
    rows = [(None, "a b c d e f", 1, "x"), (2, "a b c d e f", 1, None), (2, "a b c d e f", 1, None)]
    found = near_duplicates(spark.createDataFrame(rows, empty.schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found)[-1] == (2, 2, True)
    assert len(found) == 3 and all(r.kept for r in found)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 400)], "u long, v long")
    found = {r.id: r.component_id for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 201)}, 400: 400, 500: 400}
