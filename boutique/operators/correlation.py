"""Ad spend against revenue: daily series, lagged correlations, a distributed-lag fit, anomalies.

Every table here has one row per calendar day (or per channel and day), so its size
is bounded by the date span, not by the number of orders; the order-level input is
aggregated to days first, with map-side partial sums.  Ordering windows over those
day tables are therefore small.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from boutique.functions.columns import normalised_channel
from boutique.functions.stats import pair_count, pearson

DEFAULT_LAGS = (0, 1, 2)


def daily_revenue(base: DataFrame) -> DataFrame:
    """(date, revenue_ht): net revenue of the delivered base per order date, NULL dates dropped."""
    return (base.where(F.col("order_date").isNotNull())
            .groupBy(F.col("order_date").alias("date"))
            .agg(F.coalesce(F.sum("total_ht_eur"), F.lit(0.0)).alias("revenue_ht")))


def daily_spend(stg_marketing: DataFrame, by_channel: bool = False) -> DataFrame:
    """(date[, channel], ad_spend_eur): spend over every row and copy of the date; NULL spend as 0."""
    keys = [F.col("date")]
    if by_channel:
        keys.append(normalised_channel("channel").alias("channel"))
    return (stg_marketing.groupBy(*keys)
            .agg(F.coalesce(F.sum("ad_spend_eur"), F.lit(0.0)).alias("ad_spend_eur")))


def revenue_calendar(base: DataFrame) -> DataFrame:
    """(date, revenue_ht) for every day from the first to the last order date; 0 without sales."""
    # One row per day, so ordering them in one task is cheap; each day also yields the empty days after it.
    order = Window.orderBy("date")
    daily = daily_revenue(base).where(F.col("date").isNotNull()).withColumn(
        "_last", F.coalesce(F.date_sub(F.lead("date").over(order), 1), F.col("date")))
    on_day = F.when(F.col("_day") == F.col("date"), F.coalesce("revenue_ht", F.lit(0.0))).otherwise(0.0)
    return (daily.withColumn("_day", F.explode(F.sequence("date", "_last")))
            .select(F.col("_day").alias("date"), on_day.alias("revenue_ht")))


def daily_spend_revenue(base: DataFrame, stg_marketing: DataFrame) -> DataFrame:
    """Days with both sales and spend, with the revenue of the next one and two such rows.

    The offsets count rows, not calendar days; the last two rows have no successors and
    are dropped.
    """
    joined = daily_revenue(base).join(daily_spend(stg_marketing), "date", "inner")
    order = Window.orderBy("date")
    return (joined.select("date", "revenue_ht", "ad_spend_eur",
                          F.lead("revenue_ht", 1).over(order).alias("revenue_lag_1"),
                          F.lead("revenue_ht", 2).over(order).alias("revenue_lag_2"))
            .where(F.col("revenue_lag_2").isNotNull()))


def lagged_correlation(spend_revenue: DataFrame) -> DataFrame:
    """Pearson r of spend with revenue at row offsets 0, 1, 2, over the same rows; n is shared."""
    stats = spend_revenue.agg(
        F.count(F.lit(1)).alias("n"),
        pearson("ad_spend_eur", "revenue_ht").alias("r0"),
        pearson("ad_spend_eur", "revenue_lag_1").alias("r1"),
        pearson("ad_spend_eur", "revenue_lag_2").alias("r2"))
    return stats.select(F.explode(F.array(
        *[F.struct(F.lit(k).alias("lag"), F.col("n").alias("n"), F.col(f"r{k}").alias("r")) for k in DEFAULT_LAGS]
    )).alias("s")).select(F.col("s.lag").cast("int").alias("lag"), F.col("s.n").cast("long").alias("n"),
                          F.col("s.r").cast("double").alias("r"))


def _lagged_pairs(base: DataFrame, spend: DataFrame, lags) -> DataFrame:
    """Pairs (spend on day d, revenue on day d + lag) for each lag, inside the revenue range."""
    shifted = spend.withColumn("lag", F.explode(F.array(*[F.lit(int(k)) for k in lags])))
    revenue = revenue_calendar(base).withColumnRenamed("date", "_target")
    return shifted.join(revenue, F.date_add(shifted["date"], shifted["lag"]) == revenue["_target"], "inner")


def lagged_correlation_calendar(base: DataFrame, stg_marketing: DataFrame, lags=DEFAULT_LAGS) -> DataFrame:
    """Pearson r of daily spend with net revenue ``lag`` calendar days later, one row per lag.

    Days without sales count as 0 inside the sales date range.
    """
    pairs = _lagged_pairs(base, daily_spend(stg_marketing), lags)
    stats = (pairs.groupBy("lag")
             .agg(pair_count("ad_spend_eur", "revenue_ht").alias("n"),
                  pearson("ad_spend_eur", "revenue_ht").alias("r")))
    all_lags = base.sparkSession.createDataFrame([(int(k),) for k in lags], "lag int")
    return (all_lags.join(stats, "lag", "left")
            .select(F.col("lag").cast("int"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                    F.col("r").cast("double")))


def lagged_correlation_by_channel(base: DataFrame, stg_marketing: DataFrame, lags=DEFAULT_LAGS) -> DataFrame:
    """Per normalised channel and lag: Pearson r of the channel's daily spend with revenue
    ``lag`` calendar days later."""
    spend = daily_spend(stg_marketing, by_channel=True)
    pairs = _lagged_pairs(base, spend, lags)
    stats = (pairs.groupBy("channel", "lag")
             .agg(pair_count("ad_spend_eur", "revenue_ht").alias("n"),
                  pearson("ad_spend_eur", "revenue_ht").alias("r")))
    grid = spend.select("channel").distinct().withColumn(
        "lag", F.explode(F.array(*[F.lit(int(k)) for k in lags])))
    return (grid.join(stats, ["channel", "lag"], "left")
            .select("channel", F.col("lag").cast("int"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), F.col("r").cast("double")))


REGRESSION_TERMS = ("intercept", "spend_lag_0", "spend_lag_1", "spend_lag_2")


def distributed_lag_design(base: DataFrame, stg_marketing: DataFrame) -> DataFrame:
    """Rows (date, revenue, spend_lag_0, spend_lag_1, spend_lag_2) for every day of the revenue
    range whose day-2 is also in it; spend is 0 on days without spend rows."""
    calendar = revenue_calendar(base).join(daily_spend(stg_marketing), "date", "left").select(
        "date", "revenue_ht", F.coalesce(F.col("ad_spend_eur"), F.lit(0.0)).alias("spend"))
    order = Window.orderBy("date")
    return (calendar.select("date", "revenue_ht",
                            F.col("spend").alias("spend_lag_0"),
                            F.lag("spend", 1).over(order).alias("spend_lag_1"),
                            F.lag("spend", 2).over(order).alias("spend_lag_2"),
                            F.lag("date", 2).over(order).alias("_two_before"))
            .where(F.col("_two_before").isNotNull())
            .drop("_two_before"))


def distributed_lag_regression(base: DataFrame, stg_marketing: DataFrame) -> DataFrame:
    """Ordinary least squares of daily revenue on an intercept and spend at lags 0, 1, 2.

    The cross-product sums X'X and X'y are aggregated by Spark (16 + 4 numbers); the 4x4
    system is solved on the driver.  All coefficients are NULL when the fit is not unique.
    """
    design = distributed_lag_design(base, stg_marketing)
    xs = [F.lit(1.0)] + [F.col(c) for c in REGRESSION_TERMS[1:]]
    y = F.col("revenue_ht")
    sums = [F.sum(a * b) for a in xs for b in xs] + [F.sum(a * y) for a in xs] + [F.count(F.lit(1))]
    row = design.agg(*sums).first()
    n = int(row[-1])
    coefficients: list[float | None] = [None] * len(xs)
    if n > 0:
        xtx = np.array(row[:16], dtype=float).reshape(4, 4)
        xty = np.array(row[16:20], dtype=float)
        if np.linalg.matrix_rank(xtx) == 4:
            coefficients = [float(v) for v in np.linalg.solve(xtx, xty)]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType()),
                           T.StructField("n", T.LongType())])
    spark: SparkSession = base.sparkSession
    return spark.createDataFrame([(t, c, n) for t, c in zip(REGRESSION_TERMS, coefficients)], schema)


def daily_revenue_anomalies(base: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue is ``threshold`` or more sample standard deviations from the mean of the
    previous ``window_days`` days (days without sales count as 0)."""
    calendar = revenue_calendar(base)
    order = Window.orderBy("date")
    trailing = order.rowsBetween(-window_days, -1)
    scored = calendar.select(
        "date", "revenue_ht",
        F.count(F.lit(1)).over(trailing).alias("_days"),
        F.avg("revenue_ht").over(trailing).alias("trailing_mean"),
        F.stddev_samp("revenue_ht").over(trailing).alias("trailing_stddev"))
    z = F.when(F.col("trailing_stddev") != 0,
               (F.col("revenue_ht") - F.col("trailing_mean")) / F.col("trailing_stddev"))
    return (scored.where(F.col("_days") == window_days)
            .select("date", "revenue_ht", "trailing_mean", "trailing_stddev", z.alias("z"))
            .where(F.abs(F.col("z")) >= threshold))
