"""Licence notices against a plain search of every word position."""

import random
import re

from boutique.llm.licences import find_licences

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    places = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    ]
    at = [i for i, _ in places]
    return len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


def test_phrases_and_templates(spark):
    draw = random.Random(9)
    parts = ["CC", "by", "cc-BY", "general", "Public", "LICENSE", "all", "rights", "reserved.", "été", "x1", "GENERAL PUBLIC\nlicense", "İ", "\x00"]
    texts = [" ".join(draw.choices(parts, k=draw.choice([0, 1, 5, 31, 32, 33, 64, 65, 400]))) for _ in range(150)]
    texts += [None, "", "cc", "by cc by cc by", "word " * 31 + "cc by", "word " * 20_000 + "all rights reserved"]
    documents = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, words string")
    found = {r.doc_id: r for r in find_licences(documents).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_labels_of_longer_notices(spark):
    rows = [
        (1, "Some text. Licensed under the Apache License, Version 2.0."),
        (2, "This work is licensed under the GNU General Public License, version 3."),
        (3, "Released under the MIT License."),
        (4, "Released under the license of the house, which is no licence."),
        (5, "Permission is hereby granted, free of charge, to any person getting a copy of this software"),
        (5, "Permission is hereby granted, free of charge, to any person getting a copy of this software"),
    ]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == {1: "apache-2.0", 2: "gpl,gpl-3.0", 3: "mit", 4: "", 5: "mit"}
    assert len(found) == 5
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []
