"""Restated revenue: the finance mart rebuilt from cleaned raw tables, beside the reported one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutique.plans.layers import Layers
from boutique.sources.raw import RawTables
from boutique.sources.sinks import write_table

# Other spellings of a country, lower-cased, and the one they are counted under.
COUNTRY_SPELLINGS = {"belgi\u00eb": "belgique"}


def clean_country(country: str):
    """Country without outer spaces, in lower case and in one spelling."""
    name = F.lower(F.trim(F.col(country)))
    for other, usual in COUNTRY_SPELLINGS.items():
        name = F.when(name == other, F.lit(usual)).otherwise(name)
    return name


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key: the smallest, which is the same on every run."""
    rest = F.struct(*[c for c in df.columns if c != key])
    return df.groupBy(key).agg(F.min(rest).alias("_row")).select(key, "_row.*").select(df.columns)


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per customer.  A customer whose rows name different countries has none."""
    cleaned = customers.withColumn("country", clean_country("country"))
    countries = cleaned.groupBy("id").agg(F.min("country").alias("_first"), F.max("country").alias("_last"))
    agreed = countries.select("id", F.when(F.col("_first") == F.col("_last"), F.col("_first")).alias("country"))
    return (one_row_per_key(cleaned.drop("country"), "id").join(agreed, "id", "inner").select(customers.columns))


def clean_order_items(order_items: DataFrame) -> DataFrame:
    """One row per order line, with its status spelled as in 'Cancelled'."""
    return one_row_per_key(order_items, "item_id").withColumn("item_status", F.initcap(F.trim("item_status")))


def _by_month_and_country(mart: DataFrame, side: str) -> DataFrame:
    return (mart.groupBy(F.trunc("order_date", "month").alias("order_month"), clean_country("country").alias("country"))
            .agg(F.count(F.lit(1)).alias(f"{side}_orders"),
                 F.sum("order_revenue_ht_eur").alias(f"{side}_revenue_ht_eur")))


def clean_revenue_restatement(spark: SparkSession, raw_folder: str, folder: str) -> DataFrame:
    """Write clean customers, orders, lines and the finance mart built from them under ``folder``;
    return orders and net revenue per month and country, as reported and as restated."""
    raw = RawTables(spark, raw_folder)
    clean = {
        "customers": write_table(clean_customers(raw.customers), f"{folder}/customers"),
        "shop_orders": write_table(one_row_per_key(raw.orders, "id"), f"{folder}/shop_orders"),
        "order_items": write_table(clean_order_items(raw.order_items), f"{folder}/order_items"),
    }
    restated = write_table(Layers(spark, raw=RawTables(spark, None, clean)).finance_mart,
                           f"{folder}/mart_finance_dashboard")
    sides = _by_month_and_country(Layers(spark, raw=raw).finance_mart, "reported").unionByName(
        _by_month_and_country(restated, "restated"), allowMissingColumns=True)
    orders, revenue = ("reported_orders", "restated_orders"), ("reported_revenue_ht_eur", "restated_revenue_ht_eur")
    return sides.groupBy("order_month", "country").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in orders],
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in revenue])
