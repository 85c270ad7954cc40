"""Quality statistics against plain Python, decoding against all label sequences, and verdicts on made-up text."""

import itertools
import random
import re

import numpy as np

from boutique.llm.quality import LineField, best_labels, judge_quality


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, repeated_lines = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(inside))


def made_up_documents():
    """Invented prose (label 1) and invented junk lines (label 0)."""
    draw = random.Random(5)
    words = ["river", "the", "stone", "of", "été", "walked", "and", "quiet", "house", "over", "long", "summer", "Ürün"]
    prose = lambda: " ".join(draw.choices(words, k=draw.randint(6, 20))) + "."
    junk = lambda: " ".join(word.upper() + "!!$$" for word in draw.choices(words, k=draw.randint(6, 20)))
    return [
        (i, "\n".join((prose if i % 3 else junk)() for _ in range(draw.randint(8, 15))), int(i % 3 > 0)) for i in range(90)
    ]


def test_statistics_and_verdicts(spark):
    made = made_up_documents()
    odd = [None, "", " \n \n", "a b\na b\n a b\na b\n\n\n", "x y z x y z", "日本 #|<> é́\x0b\x0cq", "same " * 300]
    rows = [(i, text) for i, text, _ in made] + list(enumerate(odd, 1000))
    labels = spark.createDataFrame([(i, label) for i, _, label in made if i < 60], "doc_id long, quality int")
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    for doc_id, text in rows:
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    held_out = [(found[i].kept, found[i].base_failed, bool(label)) for i, _, label in made if i >= 60]
    assert all(kept == label for kept, failed, label in held_out if not failed)


def test_decoding_finds_the_best_of_all_sequences():
    draw = np.random.RandomState(2)
    for _ in range(20):
        field = LineField(draw.randn(4, 2), draw.randn(2, 2), draw.randn(2))
        features = draw.randn(7, 4)
        own = features @ field.emission

        def score(labels):
            return field.first[labels[0]] + sum(own[i, x] for i, x in enumerate(labels)) + sum(
                field.transition[a, b] for a, b in zip(labels, labels[1:])
            )

        assert tuple(best_labels(field, features)) == max(itertools.product((0, 1), repeat=7), key=score)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, quality int")
    assert judge_quality(empty, empty).collect() == []
