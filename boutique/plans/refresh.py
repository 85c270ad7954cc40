"""All stored warehouse tables kept current by applying deliveries of raw rows to them.

The tables are keyed (``boutique.sources.keyed``).  A delivery replaces the lines, orders and
customers that it affects and no others, and applying it again gives the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutique.plans.layers import Layers
from boutique.sources.keyed import merge_keyed_table, read_keyed_table, write_keyed_table
from boutique.sources.raw import RawTables

LINES, FINANCIALS = "int_order_items_enriched", "int_orders_financial_aggregated"
ORDER_MARTS = ("mart_finance_dashboard", "mart_marketing_attribution")
LIFETIME_VALUE = "mart_customer_lifetime_value"
# Key by which each table's rows are replaced, and its net revenue column.
KEYS = {LINES: "item_id", FINANCIALS: "order_id", **dict.fromkeys(ORDER_MARTS, "order_id"), LIFETIME_VALUE: "customer_id"}
REVENUE = {LINES: "total_ht_eur", LIFETIME_VALUE: "lifetime_value_ht_eur"}
ORDER_REVENUE = "order_revenue_ht_eur"


def _rows_with(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``ids`` (one column)."""
    return df.join(ids.toDF("_id"), F.col(column) == F.col("_id"), "left_semi")


def _distinct_ids(*parts: DataFrame) -> DataFrame:
    """The distinct non-NULL ids of several one-column tables."""
    ids = reduce(DataFrame.union, parts).toDF("id")
    return ids.where(F.col("id").isNotNull()).distinct().checkpoint()


def store_warehouse(spark: SparkSession, folder: str, raw: RawTables) -> None:
    """Build the five tables from a first delivery and store them under ``folder``."""
    layers = Layers(spark, raw=raw)
    for name, key in KEYS.items():
        write_keyed_table(layers.model(name), f"{folder}/{name}", [key])
        if name == FINANCIALS:
            layers.override(name, read_keyed_table(spark, f"{folder}/{name}"))


def refresh_warehouse(spark: SparkSession, folder: str, delivery: RawTables, so_far: RawTables) -> None:
    """Apply a delivery of customers, orders, order lines and sessions to the five stored tables.

    ``so_far`` holds all raw rows, the delivery included.  An order is affected by new rows of its
    own, of its lines, its session or its customer; a customer by new rows of their own or of their
    orders.  What is affected is rebuilt from all its rows.
    """
    def merge(name: str, rows: DataFrame, replaced: DataFrame) -> None:
        key = KEYS[name]
        merge_keyed_table(f"{folder}/{name}", rows, [key],
                          replaced=replaced.select(F.col(replaced.columns[0]).cast("string").alias(key)))

    items = _distinct_ids(delivery.order_items.select("item_id"))
    new_lines = RawTables(spark, None, {"order_items": _rows_with(so_far.order_items, "item_id", items)})
    merge(LINES, Layers(spark, raw=new_lines).enriched, items)

    changed = _distinct_ids(delivery.orders.select("id"), delivery.order_items.select("order_id"))
    customers = _distinct_ids(delivery.customers.select("id"),
                              _rows_with(so_far.orders, "id", changed).select("customer_id"))
    orders = _distinct_ids(
        changed,
        _rows_with(so_far.orders, "session_id", delivery.web_sessions.select("session_id")).select("id"),
        _rows_with(so_far.orders, "customer_id", delivery.customers.select("id")).select("id"))
    affected = Layers(spark, raw=RawTables(spark, None, {
        "customers": so_far.customers, "web_sessions": so_far.web_sessions,
        "shop_orders": _rows_with(so_far.orders, "id", orders),
        "order_items": _rows_with(so_far.order_items, "order_id", orders)}))
    affected.override(FINANCIALS, affected.financials.checkpoint())
    for name in (FINANCIALS, *ORDER_MARTS):
        merge(name, affected.model(name), orders)

    buyers = Layers(spark, raw=RawTables(spark, None, {
        "customers": _rows_with(so_far.customers, "id", customers),
        "shop_orders": _rows_with(so_far.orders, "customer_id", customers)}))
    buyers.override(FINANCIALS, read_keyed_table(spark, f"{folder}/{FINANCIALS}"))
    merge(LIFETIME_VALUE, buyers.lifetime_value_mart, customers)


def warehouse_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and net revenue of each stored table."""
    totals = [read_keyed_table(spark, f"{folder}/{name}").agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(REVENUE.get(name, ORDER_REVENUE)), F.lit(0.0)).alias("net_revenue_ht_eur")) for name in KEYS]
    return reduce(DataFrame.unionByName, totals)
