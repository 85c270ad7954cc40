"""Fingerprints: edited texts rebuilt in plain Python, similar pairs against all pairs."""

import hashlib
import random

from boutique.llm.fingerprints import fingerprint_edits, similar_texts


def made_up_texts(draw, count):
    words = ["the", "of", "and", "river", "stone", "été", "house", "walked", "over", "long", "summer", "🙂", "und", "Haus", "big", "old"]
    return [" ".join(draw.choices(words, k=draw.choice([0, 1, 2, 30, 300]))) for _ in range(count)]


def test_edited_copies_and_neighbours(spark):
    draw = random.Random(4)
    for count in (1, 2, 7, 300):
        ids = draw.sample(range(-1000, 10**12), count)
        rows = list(zip(ids, [None, "", "🙂x"][:count] + made_up_texts(draw, max(0, count - 3))))
        found = {r.doc_id: r for r in fingerprint_edits(spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, range int")).collect()}
        assert len(found) == count
        ordered = sorted(rows, key=lambda row: -row[0])
        for (doc_id, text), (next_id, following) in zip(ordered, ordered[1:] + ordered[:1]):
            text, following = text or "", following or ""
            half = len(text) // 2
            edited = text[: len(text) - half] + following[:half]
            r = found[doc_id]
            assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            own, changed, beside = (set(x.split()) for x in (r.fingerprint, r.edited_fingerprint, found[next_id].fingerprint))
            for value, other in ((r.near_edited, changed), (r.near_next, beside)):
                assert abs(value - (len(own & other) / len(own | other) if own | other else 1.0)) < 1e-12
    assert fingerprint_edits(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_similar_pairs_as_among_all_pairs(spark):
    draw = random.Random(6)
    vocabulary = [f"w{i}" for i in range(500)] + ["the", "of", "and", "to"] * 60
    texts = []
    for _ in range(15):
        base = draw.choices(vocabulary, k=draw.randint(20, 200))
        for edits in (0, 0, 1, 3, 10):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = {}
    for r in fingerprint_edits(documents).orderBy("doc_id").collect():
        sets.setdefault(r.fingerprint, r.doc_id)
    sets = [(i, set(x.split())) for x, i in sets.items()]
    expected = {(i, j) for i, a in sets for j, b in sets if i < j and len(a & b) >= 0.8 * len(a | b) - 1e-9}
    assert expected and {(r.doc_id, r.other_id) for r in similar_texts(documents).collect()} == expected


def test_whole_texts_count_without_frequent_words(spark):
    draw = random.Random(8)
    # Made-up words in scripts that the other documents don't use.
    russian = ["".join(draw.choices("абвгдежзиклмнопрст", k=6)) for _ in range(2000)]
    chinese = [chr(draw.randrange(0x4E00, 0x9000)) for _ in range(2000)]
    texts = ["the river and the stone of the house " * 200] * 20
    for words, space in ((russian, " "), (chinese, "")):
        opening = draw.choices(words, k=10)
        texts += [space.join(opening + draw.choices(words, k=300)) for _ in range(3)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r for r in fingerprint_edits(documents).collect() if r.doc_id >= 20]
    assert len({r.fingerprint for r in found}) == 6
    assert all(0.2 < r.near_edited < 0.5 and r.near_next < 0.2 for r in found)
    assert similar_texts(documents).collect() == []
