"""E-mail engagement: funnel rates per type and month, revenue following a click, orders before and after an e-mail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from boutique.functions.columns import id_string, month_start, ratio

# E-mail event names counted by the engagement funnel, in funnel order.
EMAIL_EVENTS = ("sent", "bounced", "opened", "clicked", "unsubscribed")


def email_engagement_rates(stg_emails: DataFrame) -> DataFrame:
    """Per (email_type, send month): e-mails with at least one event of each name, and the open
    and click rates.  An e-mail is a distinct (email_id, email_type); its month is that of its
    earliest event."""
    per_email = (stg_emails.groupBy("email_id", "email_type")
                 .agg(F.min("email_date").alias("_first"),
                      *[F.max(F.when(F.col("email_event") == e, 1).otherwise(0)).alias(e) for e in EMAIL_EVENTS]))
    return (per_email.groupBy("email_type", month_start("_first").alias("month"))
            .agg(*[F.sum(e).cast("long").alias(e) for e in EMAIL_EVENTS])
            .withColumn("open_rate", ratio("opened", "sent"))
            .withColumn("click_rate", ratio("clicked", "sent")))


def email_attributed_revenue(raw_emails: DataFrame, delivered: DataFrame, financials: DataFrame,
                             window_days: int = 7) -> DataFrame:
    """Net revenue of delivered orders placed within ``window_days`` days after a click, credited
    to the type of the customer's latest click in that window (ties: smallest email_id).

    The date-range match is an equi-join on (customer, day): each order is expanded to the
    days of its window, so only clicks that truly fall inside are paired.
    """
    clicks = (raw_emails.where((F.col("event") == "clicked") & F.col("customer_id").isNotNull())
              .select(id_string("customer_id").alias("customer_id"), id_string("email_id").alias("email_id"),
                      "email_type", F.col("date").alias("clicked_at"),
                      F.to_date("date").alias("click_date")))
    orders = (delivered.join(financials.select("order_id", "order_revenue_ht_eur"), "order_id", "inner")
              .select("order_id", "customer_id", "order_revenue_ht_eur",
                      F.explode(F.sequence(F.date_sub("order_date", window_days), F.col("order_date")))
                      .alias("click_date")))
    candidates = orders.join(clicks, ["customer_id", "click_date"], "inner")
    latest = Window.partitionBy("order_id").orderBy(F.col("clicked_at").desc(), F.col("email_id").asc())
    credited = (candidates.withColumn("_pick", F.row_number().over(latest))
                .where(F.col("_pick") == 1))
    return (credited.groupBy("email_type")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_revenue_ht_eur").alias("revenue_ht_eur")))


def email_order_lift(stg_emails: DataFrame, delivered: DataFrame, financials: DataFrame,
                     window_days: int = 7) -> DataFrame:
    """Per e-mail type: recipients' delivered orders and net revenue in the ``window_days`` days from
    the day of sending, against as many days before it.

    An order counts once for every e-mail whose window holds it.  Orders are summed per customer and
    day, and e-mails counted per customer, type and day, before the two meet, so a customer with very
    many orders brings at most one row per day.
    """
    mails = (stg_emails.where((F.col("email_event") == "sent") & F.col("customer_id").isNotNull())
             .groupBy("email_id", "email_type", "customer_id").agg(F.min("email_date").alias("_sent"))
             .groupBy("customer_id", "email_type", "_sent").agg(F.count(F.lit(1)).alias("_mails")))
    daily = (delivered.join(financials.select("order_id", "order_revenue_ht_eur"), "order_id", "inner")
             .groupBy("customer_id", F.col("order_date").alias("_day"))
             .agg(F.count(F.lit(1)).alias("_orders"), F.sum("order_revenue_ht_eur").alias("_revenue")))
    offsets = F.explode(F.sequence(F.lit(-window_days), F.lit(window_days - 1)))
    days = mails.withColumn("_offset", offsets).withColumn("_day", F.expr("date_add(_sent, _offset)"))
    before = F.col("_offset") < 0

    def total(value: str, side, zero):
        return F.coalesce(F.sum(F.when(side, F.col("_mails") * F.col(value))), F.lit(zero))

    return (days.join(daily, ["customer_id", "_day"], "left")
            .groupBy("email_type")
            .agg(F.sum(F.when(F.col("_offset") == 0, F.col("_mails"))).alias("emails"),
                 total("_orders", before, 0).alias("orders_before"),
                 total("_orders", ~before, 0).alias("orders_after"),
                 total("_revenue", before, 0.0).alias("revenue_before_ht_eur"),
                 total("_revenue", ~before, 0.0).alias("revenue_after_ht_eur"))
            .withColumn("order_lift", ratio("orders_after", "orders_before")))
