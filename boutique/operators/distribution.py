"""Distributions of order values and visitors: exact quartiles and approximate sketches.

Exact per-group quantiles come from exact global positions (range partitioning, see
``boutique.functions.ranking``), so the largest country never has to fit in one task's
memory.  Distinct visitors come from a mergeable sketch (HyperLogLog++), combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutique.functions.ranking import prefix_sums

QUARTILES = (0.25, 0.5, 0.75)


def exact_group_quantiles(df: DataFrame, group: str, value: str, probabilities=QUARTILES,
                          names=("p25", "p50", "p75"), count_name: str = "orders") -> DataFrame:
    """Per group (NULL a group of its own): number of non-NULL values and the linearly interpolated
    quantiles at ``probabilities`` (position h = (n - 1) p between sorted values)."""
    values = df.where(F.col(value).isNotNull()).select(F.col(group).alias("_g"), F.col(value).alias("_v"))
    # Position of each value in the global (group, value) order; ties may take any order among
    # themselves, which does not change the value found at a position.
    positioned, _, _ = prefix_sums(values.withColumn("_tie", F.monotonically_increasing_id()),
                                   ["_g", "_v", "_tie"], out="_pos")
    groups = positioned.groupBy(F.col("_g").alias("_group")).agg(F.count(F.lit(1)).alias("_n"),
                                                                 F.min("_pos").alias("_start"))
    located = positioned.join(groups, F.col("_g").eqNullSafe(F.col("_group")), "inner").select(
        "_g", "_v", "_n", (F.col("_pos") - F.col("_start")).alias("_k"))
    picks = []
    for p, name in zip(probabilities, names):
        h = (F.col("_n") - 1) * F.lit(p)
        lo = F.floor(h)
        picks += [F.max(F.when(F.col("_k") == lo, F.col("_v"))).alias(f"{name}_lo"),
                  F.max(F.when(F.col("_k") == F.least(lo + 1, F.col("_n") - 1), F.col("_v"))).alias(f"{name}_hi"),
                  F.max(h - lo).alias(f"{name}_frac")]
    needed = F.lit(False)
    for p in probabilities:
        lo = F.floor((F.col("_n") - 1) * F.lit(p))
        needed = needed | (F.col("_k") == lo) | (F.col("_k") == lo + 1)
    found = located.where(needed).groupBy("_g").agg(F.max("_n").alias(count_name), *picks)
    return found.select(
        F.col("_g").alias(group), F.col(count_name).cast("long"),
        *[(F.col(f"{n}_lo") + F.col(f"{n}_frac") * (F.col(f"{n}_hi") - F.col(f"{n}_lo"))).alias(n) for n in names])


def order_value_quartiles_by_country(finance_mart: DataFrame) -> DataFrame:
    """Exact quartiles of order net value per customer country (repeated rows count)."""
    return exact_group_quantiles(finance_mart, "country", "order_revenue_ht_eur")


def approx_order_value_percentiles(finance_mart: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of order net value per country, with the number of orders.

    A sketch can miss by a whole gap between neighbouring values of a small country, so every
    country's percentiles come from exact positions, whatever its size.
    """
    return exact_group_quantiles(finance_mart, "country", "order_revenue_ht_eur", (0.5, 0.9, 0.99), ("p50", "p90", "p99"))


def approx_daily_unique_visitors(stg_web_sessions: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct known customers per visit day (HyperLogLog++), never above the day's
    number of rows."""
    known = stg_web_sessions.where(F.col("customer_id").isNotNull())
    return (known.groupBy("session_date")
            .agg(F.approx_count_distinct("customer_id", relative_error).alias("_approx"),
                 F.count(F.lit(1)).alias("_rows"))
            .select("session_date", F.least("_approx", "_rows").cast("long").alias("visitors_approx")))
