"""Analyses against brute force, held-out accuracy and sanity checks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from boutique import jobs
from boutique.functions.stats import pearson
from boutique.operators import correlation
from boutique.plans.layers import Layers


def test_pearson_is_null_on_degenerate_input(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    assert df.agg(pearson("x", "y")).first()[0] is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(pearson("x", "y")).first()[0] is None
    df2 = spark.createDataFrame([(1.0, 2.0), (2.0, 4.1), (3.0, 5.9), (None, 1.0)], "x double, y double")
    expected = np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1]
    assert df2.agg(pearson("x", "y")).first()[0] == pytest.approx(expected)


@pytest.mark.parametrize("folder_fixture", ["sf_small", "odd"])
def test_distributed_lag_regression_matches_numpy(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    layers = Layers(spark, folder)
    design = correlation.distributed_lag_design(layers.delivered_base, layers.stg.marketing).toPandas()
    x = np.column_stack([np.ones(len(design)), design["spend_lag_0"], design["spend_lag_1"], design["spend_lag_2"]])
    expected, *_ = np.linalg.lstsq(x, design["revenue_ht"].to_numpy(), rcond=None)
    got = {r["term"]: r for r in jobs.distributed_lag_regression(spark, folder).collect()}
    assert [got[t]["n"] for t in correlation.REGRESSION_TERMS] == [len(design)] * 4
    for term, value in zip(correlation.REGRESSION_TERMS, expected):
        assert got[term]["coefficient"] == pytest.approx(value, rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("folder_fixture", ["sf_small", "odd"])
def test_approx_daily_unique_visitors_within_five_percent(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    exact = jobs.stg_web_sessions(spark, folder).toPandas()
    exact = exact[exact["customer_id"].notna()].groupby("session_date")["customer_id"].agg(["nunique", "size"])
    got = jobs.approx_daily_unique_visitors(spark, folder).toPandas().set_index("session_date")
    got.index = pd.to_datetime(got.index)
    exact.index = pd.to_datetime(exact.index)
    assert len(got) == len(exact)
    joined = got.join(exact)
    assert (abs(joined["visitors_approx"] - joined["nunique"]) <= 0.05 * joined["nunique"]).all()
    assert (joined["visitors_approx"] <= joined["size"]).all()


@pytest.mark.parametrize("folder_fixture", ["sf_small", "odd"])
def test_approx_percentiles_within_five_percent(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    mart = jobs.mart_finance_dashboard(spark, folder).toPandas()
    mart = mart[mart["order_revenue_ht_eur"].notna()]
    got = jobs.approx_order_value_percentiles(spark, folder).toPandas()
    for row in got.itertuples():
        values = mart[mart["country"].isna()] if row.country is None else mart[mart["country"] == row.country]
        values = values["order_revenue_ht_eur"]
        assert row.orders == len(values)
        for p, est in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            exact = float(np.quantile(values, p))
            assert values.min() <= est <= values.max()
            assert abs(est - exact) <= 0.05 * abs(exact) + 1e-9


def test_retention_matrix_matches_long_form(spark, sf_small):
    long = jobs.cohort_retention(spark, sf_small).collect()
    wide = {r["cohort_month"]: r.asDict() for r in jobs.cohort_retention_matrix(spark, sf_small).collect()}
    for r in long:
        assert wide[r["cohort_month"]][f"month_{r['month_index']}"] == pytest.approx(r["retention"]) \
            if r["retention"] is not None else wide[r["cohort_month"]][f"month_{r['month_index']}"] is None


def test_kmeans_assigns_every_buyer_once(spark, sf_small):
    clusters = jobs.rfm_kmeans_clusters(spark, sf_small)
    metrics = jobs.rfm_metrics(spark, sf_small)
    assert clusters.count() == metrics.count()
    assert clusters.select("customer_id").distinct().count() == metrics.count()
    assert {r[0] for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2, 3}


def test_markov_shares_sum_to_one(spark, sf_small):
    rows = jobs.markov_channel_attribution(spark, sf_small).collect()
    assert rows
    assert sum(r["share"] for r in rows) == pytest.approx(1.0)
    assert all(r["removal_effect"] >= -1e-9 for r in rows)


def test_recommendations_name_catalogue_products(spark, sf_small):
    recs = jobs.product_recommendations(spark, sf_small)
    products = Layers(spark, sf_small).stg.products.select("product_id").distinct()
    assert recs.join(products, "product_id", "left_anti").count() == 0
    assert recs.groupBy("customer_id").agg(F.max("recommendation_rank").alias("m")).where("m > 10").count() == 0
