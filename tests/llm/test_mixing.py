"""Mixing rates meet their targets on made-up documents."""

import os
import random

from pyspark.sql import functions as F

from boutique.llm import mixing
from boutique.llm.mixing import mixing_rates


def test_totals_meet_the_targets(spark):
    draw = random.Random(3)
    words = {"good": ["river", "stone", "house"], "poor": ["buy", "now", "click"], "toxic": ["awful", "insult", "hate"]}
    rows = []
    for i in range(900):
        domain = draw.choices(list(words), [5, 3, 2])[0]
        rows.append((i, " ".join(draw.choices(words[domain] + ["the", "of"], k=draw.randint(10, 80))), domain, 0.0))
    documents = spark.createDataFrame(rows, "doc_id long, text string, domain string, rate double")
    found = mixing_rates(documents.drop("domain"), documents.where("doc_id < 600").select("doc_id", "domain"), {"good": 0.8, "poor": 0.15, "toxic": 0.05})
    assert found.where("rate < 0 OR rate > 4").count() == 0
    totals = found.select(*(F.sum(F.col("rate") * F.col("n_tokens") * F.col("chances")[k]) for k in range(3))).first()
    assert all(abs(total / sum(totals) - share) < 0.02 for total, share in zip(totals, (0.8, 0.15, 0.05)))
    truth = documents.select("doc_id", "domain")
    used = {r.domain: r.share for r in found.join(truth, "doc_id").groupBy("domain").agg(F.avg(F.col("used").cast("int")).alias("share")).collect()}
    assert used["good"] > 0.97 and used["toxic"] < used["poor"] < 0.6


def test_missing_values_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (None, "a b")], "doc_id long, text string")
    labelled = spark.createDataFrame([(1, None), (None, "good")], "doc_id long, domain string")
    assert all(0 <= r.rate <= 4 for r in mixing_rates(documents, labelled).collect())
    assert mixing_rates(documents.limit(0), labelled.limit(0)).collect() == []


def test_a_scarce_domain_is_repeated(spark):
    words = {"good": ["river", "stone", "house"], "code": ["return", "import", "while"]}
    rows = [(i, " ".join([words[domain][i % 3], words[domain][i % 2], "the"] * 10), domain) for i in range(1000) for domain in ["code" if i % 10 == 0 else "good"]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    found = mixing_rates(documents.drop("domain"), documents.select("doc_id", "domain"), {"good": 0.75, "code": 0.25})
    totals = {r.domain: r.total for r in found.join(documents, "doc_id").groupBy("domain").agg(F.sum(F.col("copies") * F.col("n_tokens")).alias("total")).collect()}
    expected = found.select(*(F.sum(F.col("rate") * F.col("n_tokens") * F.col("chances")[k]) for k in range(2))).first()
    assert abs(expected[1] / sum(expected) - 0.25) < 0.02 * 0.25
    assert abs(totals["code"] / sum(totals.values()) - 0.25) < 0.03


def test_the_spark_driver_fits_nothing(spark, monkeypatch):
    driver, fit_classifier = os.getpid(), mixing.fit_classifier

    def fit(*args):
        assert os.getpid() != driver
        return fit_classifier(*args)

    monkeypatch.setattr(mixing, "fit_classifier", fit)
    documents = spark.createDataFrame([(1, "a b", "good"), (2, "c d", "poor")], "doc_id long, text string, domain string")
    assert mixing_rates(documents.drop("domain"), documents.drop("text")).count() == 2
