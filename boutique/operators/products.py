"""Product analyses: margin and returns per category, top products, products bought together.

Lines are summed per product before they meet the catalogue, so one product holding a large
share of lines (gift wrapping) causes no shuffle skew.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from boutique.functions.columns import ratio
from boutique.operators.finance import DELIVERED, kept_lines


def _by_category(lines: DataFrame, stg_products: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Sums per product category.  Lines are summed per product before the catalogue joins, so a
    product on a large share of lines is one row by then."""
    per_product = lines.groupBy("product_id").agg(*[total.alias(name) for name, total in sums.items()])
    catalogue = stg_products.select("product_id", "product_category")
    return (per_product.join(catalogue, "product_id", "left").groupBy("product_category")
            .agg(*[F.sum(name).alias(name) for name in sums]))


def product_category_margin(enriched: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Lines, units, revenue, cost and margin per product category over non-cancelled lines.

    A product listed twice in the catalogue counts twice; lines of unknown products fall in
    the NULL category.
    """
    money = {"revenue_ttc_eur": "total_ttc_eur", "revenue_ht_eur": "total_ht_eur", "cost_eur": "total_cost_eur",
             "net_margin_eur": "net_margin_eur"}
    sums = {"lines": F.count(F.lit(1)), "units": F.coalesce(F.sum("quantity"), F.lit(0)).cast("long"),
            **{name: F.coalesce(F.sum(column), F.lit(0.0)) for name, column in money.items()}}
    return (_by_category(kept_lines(enriched), stg_products, sums)
            .withColumn("margin_rate", ratio("net_margin_eur", "revenue_ht_eur")))


def returns_rate_by_category(enriched: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Units delivered, returned and cancelled per category, and the share returned."""
    def units(status: str):
        return F.coalesce(F.sum(F.when(F.col("item_status") == status, F.col("quantity"))), F.lit(0)).cast("long")

    sums = {f"units_{status.lower()}": units(status) for status in ("Delivered", "Returned", "Cancelled")}
    return (_by_category(enriched, stg_products, sums)
            .withColumn("return_rate",
                        ratio("units_returned", F.col("units_delivered") + F.col("units_returned"))))


def top_products_by_category(enriched: DataFrame, stg_products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by net revenue in each category (non-cancelled lines).

    Lines are summed per product before the catalogue join, then ranked within each
    category; Spark applies the rank limit per partition before the shuffle, so a category
    holding most products still ships only ``top`` rows per partition.
    """
    per_product = (kept_lines(enriched).where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.coalesce(F.sum("total_ht_eur"), F.lit(0.0)).alias("revenue_ht_eur"),
                        F.sum("quantity").cast("long").alias("units")))
    memberships = stg_products.select("product_id", "product_category").distinct()
    ranked = per_product.join(memberships, "product_id", "inner")
    order = Window.partitionBy("product_category").orderBy(
        F.round("revenue_ht_eur", 6).desc(), F.col("product_id").asc())
    return (ranked.withColumn("product_rank", F.row_number().over(order))
            .where(F.col("product_rank") <= top)
            .select("product_category", F.col("product_rank").cast("int"), "product_id",
                    "revenue_ht_eur", "units"))


def delivered_baskets(stg_orders: DataFrame, enriched: DataFrame) -> DataFrame:
    """(order_id, items): distinct non-NULL products on the non-cancelled lines of each delivered
    order; empty baskets dropped."""
    delivered = stg_orders.where(F.col("order_status") == F.lit(DELIVERED)).select("order_id").distinct()
    lines = kept_lines(enriched).where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    return (lines.join(delivered, "order_id", "left_semi")
            .groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items")))


def product_affinity_pairs(stg_orders: DataFrame, enriched: DataFrame, min_share: float = 0.001,
                           min_baskets: int = 2) -> DataFrame:
    """Product pairs bought together in at least max(min_baskets, ceil(min_share * N)) of the N
    delivered baskets, with support, both confidences and lift.

    Frequent pairs are mined with Spark's parallel FP-growth, which counts itemsets through
    conditional FP-trees instead of listing every pair of every basket.
    """
    baskets = delivered_baskets(stg_orders, enriched).checkpoint(eager=True)
    n = baskets.count()
    spark = baskets.sparkSession
    schema = ("product_a string, product_b string, baskets_together long, support double, "
              "confidence_a_to_b double, confidence_b_to_a double, lift double")
    if n == 0:
        return spark.createDataFrame([], schema)
    threshold = max(min_baskets, math.ceil(min_share * n))
    model = FPGrowth(itemsCol="items", minSupport=(threshold - 0.5) / n, minConfidence=1.0).fit(baskets)
    itemsets = model.freqItemsets
    singles = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("freq").alias("count"))
    pairs = (itemsets.where(F.size("items") == 2)
             .select(F.array_min("items").alias("product_a"), F.array_max("items").alias("product_b"),
                     F.col("freq").alias("baskets_together")))
    a = singles.select(F.col("item").alias("product_a"), F.col("count").alias("count_a"))
    b = singles.select(F.col("item").alias("product_b"), F.col("count").alias("count_b"))
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", F.col("baskets_together").cast("long"),
                    (F.col("baskets_together") / F.lit(n)).alias("support"),
                    (F.col("baskets_together") / F.col("count_a")).alias("confidence_a_to_b"),
                    (F.col("baskets_together") / F.col("count_b")).alias("confidence_b_to_a"),
                    (F.col("baskets_together") * F.lit(float(n)) / (F.col("count_a") * F.col("count_b")))
                    .alias("lift")))
