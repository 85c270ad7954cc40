"""Language-model scores: word frequencies counted plainly, likelihoods summed over all state paths."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from boutique.llm.scoring import Markov, document_scores, expected_counts, log10_likelihood, maximised, score_texts


def random_model(draw, states, symbols):
    rows = lambda shape: (lambda x: x / x.sum(-1, keepdims=True))(draw.uniform(0.1, 1, shape))
    return Markov(rows(states), rows((states, states)), rows((states, symbols)).T)


def path_chances(model, sequence):
    for path in itertools.product(range(len(model.first)), repeat=len(sequence)):
        chance = model.first[path[0]] * model.emission[sequence[0], path[0]]
        for i in range(1, len(sequence)):
            chance *= model.transition[path[i - 1], path[i]] * model.emission[sequence[i], path[i]]
        yield path, chance


def test_likelihood_and_expected_counts_sum_over_all_paths():
    draw = np.random.RandomState(1)
    model = random_model(draw, 3, 5)
    sequences = [draw.randint(0, 5, n) for n in (1, 4, 6, 2)]
    at = np.cumsum([0, *map(len, sequences)])
    found = log10_likelihood(model, np.concatenate(sequences), at)
    counts = expected_counts(model, np.concatenate(sequences), at)
    first, moves, emitted = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for sequence, score in zip(sequences, found):
        paths = list(path_chances(model, sequence))
        total = sum(chance for _, chance in paths)
        assert math.isclose(score, math.log10(total), rel_tol=1e-9)
        for path, chance in paths:
            first[path[0]] += chance / total
            for a, b in zip(path, path[1:]):
                moves[a, b] += chance / total
            for symbol, state in zip(sequence, path):
                emitted[symbol, state] += chance / total
    assert np.allclose(counts.first, first) and np.allclose(counts.transition, moves) and np.allclose(counts.emission, emitted)


def test_training_raises_the_likelihood():
    draw = np.random.RandomState(2)
    symbols, at = draw.randint(0, 4, 600) + 4 * np.repeat(draw.randint(0, 2, 20), 30), np.arange(0, 601, 30)
    model, prior, scores = random_model(draw, 2, 8), np.full(8, 1e-6), []
    for _ in range(15):
        scores.append(log10_likelihood(model, symbols, at).sum())
        model = maximised(expected_counts(model, symbols, at), prior)
    assert scores == sorted(scores) and scores[-1] > scores[0] + 50


def test_word_frequencies(spark):
    draw = random.Random(8)
    words = [f"W{i}" for i in range(50)]
    rows = [(i, " ".join(draw.choices(words[: 10 + i], k=draw.randint(1, 60)))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, "never seen\x0bbefore"), (103, "É é w1 W1")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(documents, F.col("doc_id") % 2 == 0).collect()}
    tokens = {i: [w.lower() if w.isascii() else w for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for i, t in rows}
    counts = Counter(x for i in tokens if i % 2 == 0 for x in tokens[i])
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in own)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[x] > 0 for x in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_beats_word_frequencies_on_held_out_documents(spark, sf_small):
    total = document_scores(spark, sf_small).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = score_texts(documents, F.lit(False)).collect()
    assert sorted((r.n_tokens, r.n_known, abs(round(r.base_score, 9)), abs(round(r.score, 9))) for r in found) == [(1, 0, 0, 0), (3, 0, 0, 0)]
    assert score_texts(documents.limit(0), F.lit(True)).collect() == []
