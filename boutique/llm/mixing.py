"""Mix documents so that the token totals of their domains meet target shares.

A classifier fitted on a labelled table gives each document a probability for each domain.  A
document then counts towards every domain by its probability.  Its rate, the chance that it is
used, or the number of times if above 1, comes from a least-squares fit of the domains' expected totals to their targets: projected
gradient steps, for which Spark sums the totals over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutique.llm.tables import fitted_in_task, read, stored
from boutique.llm.words import hash_words, text_blocks

# The classifier is fitted on at most this many labelled documents, chosen by a hash of their ids.
FIT_DOCUMENTS = 3000
FIT_STEPS = 200
_FEATURES = 1 << 16
_MAX_STEPS = 40

# A document of a scarce domain is repeated at most this often.
MOST_COPIES = 4.0

# Target share of all tokens for each domain.
TARGETS = {"good": 0.97, "poor": 0.02, "toxic": 0.01}


class Classifier(NamedTuple):
    """Domains and the weights of hashed words (the last row holds each domain's constant)."""

    domains: list[str]
    weights: np.ndarray


def _word_features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each text: hashed words, their weights (a unit vector of damped counts) and the number of words."""
    for first, end in text_blocks(texts):
        hashes, at = hash_words(texts[first:end], lower=True)
        places = (hashes % np.uint64(_FEATURES)).astype(np.int64)
        for low, high in zip(at[:-1], at[1:], strict=True):
            words, counts = np.unique(places[low:high], return_counts=True)
            values = np.log1p(counts)
            yield words, values / max(np.sqrt((values**2).sum()), 1e-9), high - low


def fit_classifier(texts: list[bytes], domains: list[str], names: list[str]) -> Classifier:
    """Multinomial logistic regression on hashed words, by gradient descent with momentum."""
    truth = np.eye(len(names))[[names.index(domain) for domain in domains]] if texts else np.zeros((0, len(names)))
    shares = np.log((truth.sum(0) + 1) / (len(texts) + len(names)))
    weights, speed = np.zeros((_FEATURES + 1, len(names))), 0.0
    weights[-1] = shares
    if not texts:
        return Classifier(names, weights)
    found = list(_word_features(texts))
    rows = np.repeat(np.arange(len(texts)), [len(words) for words, _, _ in found])
    columns, values = np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])
    for _ in range(FIT_STEPS):
        scores = np.column_stack([np.bincount(rows, values * weights[columns, k], len(texts)) for k in range(len(names))]) + weights[-1]
        error = _softmax(scores) - truth
        gradient = np.column_stack([np.bincount(columns, values * error[rows, k], _FEATURES + 1) for k in range(len(names))])
        gradient[-1] = error.sum(0)
        speed = 0.9 * speed - 4.0 * (gradient / len(texts) + 1e-5 * weights)
        weights = weights + speed
    return Classifier(names, weights)


def _softmax(scores: np.ndarray) -> np.ndarray:
    chances = np.exp(scores - scores.max(-1, keepdims=True))
    return chances / chances.sum(-1, keepdims=True)


def domain_chances(documents: DataFrame, labelled: DataFrame, names: list[str]) -> DataFrame:
    """`doc_id`, `n_tokens` (words) and `chances` (of each domain in `names`) of every document.

    `labelled` has `doc_id` and `domain`; documents without a domain in `names` teach nothing.
    """
    sample = (
        labelled.where(F.col("domain").isin(names) & F.col("doc_id").isNotNull())
        .select("doc_id", "domain").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS)
    )
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def fit(rows: Iterator[dict]) -> Classifier:
        known = list(rows)
        return fit_classifier([(row["text"] or "").encode() for row in known], [row["domain"] for row in known], names)

    classifier = fitted_in_task(texts.join(F.broadcast(sample), "doc_id").select("text", "domain"), fit)
    shared = documents.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.weights
        for batch in batches:
            found = _word_features([text or b"" for text in batch.column(1).cast(pa.binary()).to_pylist()])
            rows = [(n, _softmax(values @ weights[words] + weights[-1])) for words, values, n in found]
            columns = [pa.array([n for n, _ in rows], pa.int64()), pa.array([x for _, x in rows], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_tokens", "chances"])

    return texts.mapInArrow(run, "doc_id long, n_tokens long, chances array<double>")


def _rates(chances: np.ndarray, steps: list[np.ndarray], highest: float) -> np.ndarray:
    """Rates of documents after the given steps; all start at 1."""
    rates = np.ones(len(chances))
    for step in steps:
        rates = np.clip(rates - sum(chances[:, k] * change for k, change in enumerate(step)), 0.0, highest)
    return rates


def _chances(batch: pa.RecordBatch, domains: int) -> np.ndarray:
    return batch.column("chances").flatten().to_numpy(zero_copy_only=False).reshape(-1, domains)


def fit_rates(documents: DataFrame, totals: list[float], highest: float = MOST_COPIES) -> DataFrame:
    """Add `rate`, from 0 to `highest`, to documents with `doc_id`, `n_tokens` and `chances`.

    The rates bring the expected totals, the sums of rate * n_tokens * chance, as near to `totals` as
    they can, each difference measured against the domain's present total.  All start at 1.
    Each step moves against the gradient and is cut to the allowed range; the present totals bound the
    curvature, so whole steps never overshoot.
    """
    steps: list[np.ndarray] = []

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = np.zeros(len(totals))
        for batch in batches:
            chances = _chances(batch, len(totals))
            reached += (_rates(chances, steps, highest) * batch.column("n_tokens").to_numpy()) @ chances
        yield pa.RecordBatch.from_arrays([pa.array([reached.tolist()], pa.list_(pa.float64()))], ["reached"])

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = pa.array(_rates(_chances(batch, len(totals)), steps, highest), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, rates], [*batch.schema.names, "rate"])

    present = last = None
    for _ in range(_MAX_STEPS):
        # One row per task.  The steps are data of the tasks: as a growing expression, each would be compiled anew.
        found = documents.select("n_tokens", "chances").mapInArrow(expected, "reached array<double>").collect()
        reached = np.sum([np.zeros(len(totals)), *(row.reached for row in found)], axis=0)
        if present is None:
            present = np.maximum(reached, 1e-9)
        if last is not None and np.abs(reached - last).max() <= 1e-4 * max(sum(totals), 1.0):
            break
        steps.append((reached - np.array(totals)) / present)
        last = reached
    return documents.select("doc_id", "n_tokens", "chances").mapInArrow(rated, "doc_id long, n_tokens long, chances array<double>, rate double")


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """Rate at which to use each document so that the domains meet their target shares.

    A rate of 2.5 means two copies and a third one with a chance of one half.

    `documents` has `doc_id` and `text`, `labelled` has `doc_id` and `domain`; other columns are
    ignored.  The first domain of `targets` is used in full and sets the size of the others.  Returns
    `doc_id`, `n_tokens` (words), `chances` (by domain, in the order of `targets`), `rate`, `copies`
    (drawn at that rate by a hash of the id, so that it is the same each time) and `used` (whether
    there are any).  Repeated rows are drawn alike.  A missing text has
    no words and takes the domains' usual chances; a row without an id is drawn like any other.
    """
    names = list(targets)
    chances = stored(domain_chances(documents, labelled, names))
    first = chances.agg(F.sum(F.col("n_tokens") * F.get("chances", F.lit(0)))).first()[0] or 0.0
    rated = fit_rates(chances, [first * share / targets[names[0]] for share in targets.values()])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    return rated.withColumn("copies", F.ceil(F.col("rate") - draw)).withColumn("used", F.col("copies") > 0)


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Domain of each row of a table with `doc_id`, `quality` and `toxic`: toxic, good or poor."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select(F.col("doc_id").cast("long"), domain.alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Mixing rates of all documents, with domains learnt from their labels."""
    return mixing_rates(read(spark, folder, "documents"), labelled_domains(read(spark, folder, "labels")))
