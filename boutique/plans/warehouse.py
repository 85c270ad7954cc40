"""The SQL-layer job: staging views, intermediate tables and marts, written in dependency order.

All seven raw tables are validated before anything is written, so a missing table or
column fails the run at once.  Each table is replaced whole (overwrite), so a second
run gives the same tables and a run stopped part-way is repaired by running again.
The intermediate order financials are stored once and the three marts read the stored
copy instead of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutique.plans.layers import Layers
from boutique.sources.raw import RAW_TABLES, RawTables
from boutique.sources.sinks import write_table

INTERMEDIATE_TABLES = ("int_order_items_enriched", "int_orders_financial_aggregated")
MART_TABLES = ("mart_finance_dashboard", "mart_marketing_attribution", "mart_customer_lifetime_value")


def build_warehouse_layers(spark: SparkSession, raw_folder: str, warehouse_folder: str) -> DataFrame:
    """Run the layer job; returns (table_name, row_count) for every written table."""
    raw = RawTables(spark, raw_folder)
    for table in RAW_TABLES:
        raw[table]  # reads the schema and checks the declared columns
    layers = Layers(spark, raw=raw)
    layers.stg.register_views()
    counts = []
    for name in INTERMEDIATE_TABLES + MART_TABLES:
        stored = write_table(layers.model(name), f"{warehouse_folder}/{name}")
        layers.override(name, stored)
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "table_name string, row_count long").select(
        "table_name", F.col("row_count").cast("long"))
