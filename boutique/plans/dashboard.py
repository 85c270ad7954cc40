"""The tables behind the dashboard's pages, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boutique.operators import cohorts, finance, marketing, rfm
from boutique.plans.layers import Layers
from boutique.session import shared_folder
from boutique.sources.raw import RawTables
from boutique.sources.published import publish_tables

DASHBOARD_INPUTS = ("customers", "shop_orders", "order_items", "web_sessions", "marketing_performance")
DASHBOARD_PAGES = {
    "finance": ("finance_kpis", "failure_rate_by_country"),
    "advertising": ("roas_by_channel",),
    "customers": ("cohort_cumulative_ltv", "cohort_retention_matrix_long", "segment_shares"),
}


def dashboard_tables(layers: Layers) -> dict[str, DataFrame]:
    """The dashboard's tables by name.  What several of them need is computed once."""
    shared_folder(layers.spark)  # makes sure a checkpoint folder is set
    layers.override("int_orders_financial_aggregated", layers.financials.checkpoint())
    layers.override("delivered_order_base", layers.delivered_base.checkpoint())
    base, stg = layers.delivered_base, layers.stg
    return {
        "finance_kpis": finance.finance_kpis(layers.finance_mart),
        "failure_rate_by_country": finance.failure_rate_by_country(stg.orders, stg.customers),
        "roas_by_channel": marketing.roas_by_channel(layers.attribution_mart, stg.marketing),
        "cohort_cumulative_ltv": cohorts.cohort_cumulative_ltv(base, stg.customers),
        "cohort_retention_matrix_long": cohorts.cohort_retention_matrix_long(cohorts.cohort_retention(layers.cohort_activity)),
        "segment_shares": rfm.segment_shares(rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(base)))),
    }


def publish_dashboard(spark: SparkSession, raw_folder: str, folder: str) -> DataFrame:
    """Publish all tables of the dashboard at ``folder``; returns each one's page and number of rows.

    A missing input table or column is named in an error before anything is written.
    """
    raw = RawTables(spark, raw_folder)
    for table in DASHBOARD_INPUTS:
        raw[table]  # reads the schema and checks the declared columns
    stored = publish_tables(spark, dashboard_tables(Layers(spark, raw=raw)), folder)
    counts = [(page, name, stored[name].count()) for page, names in DASHBOARD_PAGES.items() for name in names]
    return spark.createDataFrame(counts, "page string, table_name string, row_count long")
