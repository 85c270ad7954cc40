"""Join rows with those of the days before them, by equality on spans of days.

A row that looks back some days would otherwise need a copy per day.  Spans are as long as the window, so
every window touches one or two of them, and the exact days are compared within a span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def span_of_day(day: str, days_back: int) -> Column:
    """Number of the span that holds a day."""
    return F.floor(F.unix_date(day) / (days_back + 1))


def spans_of_window(last_day: str, days_back: int) -> Column:
    """Numbers of the spans that the days from ``days_back`` before ``last_day`` up to it touch."""
    first = F.floor((F.unix_date(last_day) - days_back) / (days_back + 1))
    return F.when(F.col(last_day).isNotNull(), F.array_distinct(F.array(first, span_of_day(last_day, days_back))))


def join_days_before(visits: DataFrame, orders: DataFrame, days_back: int, how: str = "inner") -> DataFrame:
    """Join each visit with its customer's orders of that `day` or up to ``days_back`` days later.

    ``visits`` have `customer_id`, `day` and `session_id`; ``orders`` have `customer_id` and `order_date`.  A
    pair comes once.  ``how`` is "inner" or "left_anti", which gives the visits without such an order.
    Spark takes orders that come out of joins for fewer than they are, so they are never broadcast.
    """
    # A visit without a customer matches nothing; its own span keeps such visits from gathering in one task.
    span = F.when(F.col("customer_id").isNull(), F.xxhash64("session_id")).otherwise(span_of_day("day", days_back))
    placed = (orders.withColumn("_order_span", F.explode(spans_of_window("order_date", days_back)))
              .withColumnRenamed("customer_id", "_buyer").hint("merge"))
    same = ((F.col("customer_id") == F.col("_buyer")) & (F.col("_span") == F.col("_order_span"))
            & F.col("day").between(F.date_sub("order_date", days_back), F.col("order_date")))
    return visits.withColumn("_span", span).join(placed, same, how).drop("_span", "_order_span", "_buyer")
