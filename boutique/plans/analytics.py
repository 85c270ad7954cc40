"""The analysis job: delivered base, cohort retention, spend-revenue lag correlation and RFM.

The delivered-order base is built once and checkpointed (to the session's shared
checkpoint folder), then every analysis reads that copy.  Retention and the lag
correlation are written as tables, the RFM segmentation is exported as CSV, and the
segment shares are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boutique.operators import cohorts, correlation, rfm
from boutique.plans.layers import Layers
from boutique.sources.raw import RawTables
from boutique.sources.sinks import export_csv, write_table

# Raw tables the analysis job reads.
ANALYSIS_INPUTS = ("shop_orders", "order_items", "customers", "marketing_performance")


def export_rfm_segments(segments: DataFrame, path: str) -> DataFrame:
    """Export the RFM segments as CSV (header, no index, ordered by customer_id) and read it back
    with the segments' schema."""
    export_csv(segments, path, order_by=["customer_id"])
    spark = segments.sparkSession
    return (spark.read.schema(segments.schema).option("header", True).option("escape", '"')
            .option("enforceSchema", False).csv(path))


def customer_analytics_run(spark: SparkSession, raw_folder: str, output_folder: str) -> DataFrame:
    raw = RawTables(spark, raw_folder)
    for table in ANALYSIS_INPUTS:
        raw[table]
    layers = Layers(spark, raw=raw)
    base = layers.delivered_base.checkpoint(eager=True)
    layers.override("delivered_order_base", base)
    write_table(cohorts.cohort_retention(cohorts.cohort_activity(base)), f"{output_folder}/cohort_retention")
    spend_revenue = correlation.daily_spend_revenue(base, layers.stg.marketing)
    write_table(correlation.lagged_correlation(spend_revenue), f"{output_folder}/lagged_correlation")
    segments = rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(base))).checkpoint(eager=True)
    export_rfm_segments(segments, f"{output_folder}/rfm_segments_csv")
    return rfm.segment_shares(segments)
