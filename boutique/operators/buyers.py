"""Distinct buyers over any span of days, from one small stored summary per day.

A summary is a theta sketch: it holds a bounded number of hashed customer ids, and sketches can be
united and intersected.  Once stored, questions about other periods read no orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutique.sources.sinks import write_table

# Summaries hold up to 2^14 ids; counts beyond that are off by about 0.8%.
SKETCH_BITS = 14


def store_daily_buyers(delivered: DataFrame, path: str) -> DataFrame:
    """Write (day, buyers): a summary of each day's distinct buyers; returns the stored table."""
    return write_table(delivered.groupBy(F.col("order_date").alias("day"))
                       .agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("buyers")), path)


def buyers_over_any_months(daily_buyers: DataFrame) -> DataFrame:
    """For each two months with buyers: distinct buyers from the first to the second, and buyers in both.

    Reads the stored summaries only.  Everything here has a row per month or pair of months.
    """
    months = daily_buyers.groupBy(F.trunc("day", "month").alias("month")).agg(F.theta_union_agg("buyers", SKETCH_BITS).alias("buyers"))
    span = months.agg(F.min("month").alias("lowest"), F.max("month").alias("highest"))
    month = F.expr("INTERVAL 1 MONTH")
    covered = (months.join(span)
               .withColumn("from_month", F.explode(F.sequence("lowest", "month", month)))
               .withColumn("to_month", F.explode(F.sequence("month", "highest", month)))
               .groupBy("from_month", "to_month").agg(F.theta_union_agg("buyers", SKETCH_BITS).alias("between")))
    first = months.select(F.col("month").alias("from_month"), F.col("buyers").alias("in_first"))
    last = months.select(F.col("month").alias("to_month"), F.col("buyers").alias("in_last"))
    return (covered.join(first, "from_month").join(last, "to_month")
            .select("from_month", "to_month", F.theta_sketch_estimate("between").alias("buyers_in_range"),
                    F.theta_sketch_estimate(F.theta_intersection("in_first", "in_last")).alias("buyers_in_both")))
