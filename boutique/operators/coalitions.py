"""Credit channels by what each adds to the combinations of channels that customers met (Shapley values).

Paths of visits shrink to sets of channels, added up per set, so the credit is computed on a table with
a row per combination that occurs, whatever the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutique.functions.day_spans import join_days_before
from boutique.operators.finance import DELIVERED
from boutique.operators.marketing import DEFAULT_UTM_SOURCE

LOOKBACK_DAYS = 30


def channel_sets(web_sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """(channels, paths, revenue) per set of channels on a path; ``web_sessions`` is the raw table.

    An order's path holds its customer's visits of the last 30 days.  A customer's visits on no order's
    path form one path without revenue, and so do those of a session without a customer.  Orders with
    no visit have no path.  A customer's orders and visits are first reduced to one row per day.
    """
    visits = (web_sessions.where(F.col("session_id").isNotNull())
              .select("customer_id", F.when(F.col("customer_id").isNull(), F.col("session_id")).alias("session_id"),
                      F.to_date("date").alias("day"), F.coalesce(F.lower("utm_source"), F.lit(DEFAULT_UTM_SOURCE)).alias("channel"))
              .distinct())
    placed = (orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("customer_id", "order_date")
              .agg(F.count(F.lit(1)).alias("paths"), F.coalesce(F.sum("order_revenue_ht_eur"), F.lit(0.0)).alias("revenue")))
    channels = F.sort_array(F.collect_set("channel")).alias("channels")
    won = (join_days_before(visits, placed, LOOKBACK_DAYS).groupBy("customer_id", "order_date")
           .agg(channels, F.first("paths").alias("paths"), F.first("revenue").alias("revenue")))
    lost = (join_days_before(visits, placed, LOOKBACK_DAYS, "left_anti")
            .groupBy("customer_id", "session_id").agg(channels).withColumns({"paths": F.lit(1), "revenue": F.lit(0.0)}))
    return (won.select("channels", "paths", "revenue").unionByName(lost.select("channels", "paths", "revenue"))
            .groupBy("channels").agg(F.sum("paths").alias("paths"), F.sum("revenue").alias("revenue")))


def _ways(n: Column, k: Column) -> Column:
    """Number of ways to choose k of n, as a double."""
    return F.aggregate(F.sequence(F.lit(1), k), F.lit(1.0), lambda product, i: product * (n - k + i) / i)


def shapley_credits(sets: DataFrame) -> DataFrame:
    """(utm_source, credit): Shapley values of all paths' channels, added up.

    A set is worth the mean revenue of the paths with exactly that set.  In a path's value for a
    channel, each occurring subset of its channels has one fixed weight, positive if it holds the
    channel and negative if not; so only pairs of a set and its occurring subsets are needed.
    """
    worth = sets.where("revenue != 0").select(F.col("channels").alias("subset"), (F.col("revenue") / F.col("paths")).alias("worth"))
    # A subset's first channel is in the whole set too, so sets meet only those subsets that may fit.
    pairs = (sets.select("channels", "paths", F.explode("channels").alias("first"))
             .join(worth.withColumn("first", F.get("subset", F.lit(0))), "first")
             .where(F.size(F.array_except("subset", "channels")) == 0))
    n, k = F.size("channels"), F.size("subset")
    inside = F.array_contains("subset", F.col("utm_source"))
    weight = F.when(inside, 1 / (k * _ways(n, k))).otherwise(-1 / ((n - k) * _ways(n, k)))
    credited = pairs.select("*", F.explode("channels").alias("utm_source"))
    return credited.groupBy("utm_source").agg(F.sum(F.col("paths") * F.col("worth") * weight).alias("credit"))


def shapley_channel_attribution(web_sessions: DataFrame, stg_orders: DataFrame, financials: DataFrame) -> DataFrame:
    """Net revenue of all delivered orders credited to UTM sources by Shapley value, and the paths with each source.

    ``web_sessions`` is the raw table; the other two hold ids in their stored type.  Orders without
    a visit are credited to the default source.
    """
    orders = (stg_orders.where(F.col("order_status") == DELIVERED).select("order_id", "customer_id", "order_date").distinct()
              # Spark expects few rows of an aggregate and would broadcast it, or the orders, from the driver.
              .join(financials.select("order_id", "order_revenue_ht_eur").hint("merge"), "order_id").checkpoint())
    sets = channel_sets(web_sessions, orders).checkpoint()
    on_paths = sets.agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("on_paths"))
    unvisited = (orders.agg(F.count(F.lit(1)).alias("orders"), F.sum("order_revenue_ht_eur").alias("revenue")).join(on_paths)
                 .where("orders > 0").select(F.lit(DEFAULT_UTM_SOURCE).alias("utm_source"), F.lit(0).alias("paths"),
                                             (F.coalesce("revenue", F.lit(0.0)) - F.col("on_paths")).alias("credit")))
    paths = sets.select(F.explode("channels").alias("utm_source"), "paths")
    parts = paths.unionByName(shapley_credits(sets), allowMissingColumns=True).unionByName(unvisited)
    return parts.groupBy("utm_source").agg(F.coalesce(F.sum("paths"), F.lit(0)).alias("paths"),
                                           F.coalesce(F.sum("credit"), F.lit(0.0)).alias("attributed_revenue_ht_eur"))
