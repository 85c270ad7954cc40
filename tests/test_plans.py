"""Multi-step jobs: reruns replace rather than append, missing inputs fail at once with their name."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from boutique.plans.analytics import customer_analytics_run
from boutique.plans.warehouse import build_warehouse_layers
from boutique.sources.raw import RAW_TABLES, MissingInputError


@pytest.fixture()
def scratch():
    folder = tempfile.mkdtemp(prefix="boutique-plans-")
    yield folder
    shutil.rmtree(folder, ignore_errors=True)


def test_warehouse_rerun_gives_the_same_tables(spark, sf_small, scratch):
    first = {r["table_name"]: r["row_count"] for r in build_warehouse_layers(spark, sf_small, scratch).collect()}
    second = {r["table_name"]: r["row_count"] for r in build_warehouse_layers(spark, sf_small, scratch).collect()}
    assert first == second
    assert set(first) == {"int_order_items_enriched", "int_orders_financial_aggregated", "mart_finance_dashboard",
                          "mart_marketing_attribution", "mart_customer_lifetime_value"}
    for name, rows in first.items():
        assert spark.read.parquet(os.path.join(scratch, name)).count() == rows
    assert spark.table("stg_orders").count() > 0


def test_warehouse_fails_at_once_naming_a_missing_table(spark, sf_small, scratch):
    partial = os.path.join(scratch, "raw")
    os.makedirs(partial)
    for table in RAW_TABLES:
        if table != "products":
            os.symlink(os.path.join(sf_small, f"{table}.parquet"), os.path.join(partial, f"{table}.parquet"))
    with pytest.raises(MissingInputError, match="products"):
        build_warehouse_layers(spark, partial, os.path.join(scratch, "out"))
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_analytics_run_writes_its_outputs(spark, sf_small, scratch):
    shares = customer_analytics_run(spark, sf_small, scratch).collect()
    assert sum(r["share"] for r in shares) == pytest.approx(1.0)
    assert spark.read.parquet(os.path.join(scratch, "cohort_retention")).count() > 0
    assert [r["lag"] for r in spark.read.parquet(os.path.join(scratch, "lagged_correlation")).orderBy("lag").collect()] \
        == [0, 1, 2]
    header = spark.read.option("header", True).csv(os.path.join(scratch, "rfm_segments_csv")).columns
    assert header == ["customer_id", "Recency", "Frequency", "Monetary", "R_Score", "F_Score", "M_Score",
                      "Customer_Segment"]
