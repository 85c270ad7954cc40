"""Customer lifecycle: first purchase, order sequences, active and returning buyers, 360 profile.

A customer's first order is found with a min aggregate over (date, order id), which Spark
combines map-side; nothing gathers all orders of one customer (the guest account holds a
large share) in one task.  The full order sequence uses exact global positions from
``boutique.functions.ranking`` for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boutique.functions.columns import id_string, month_start
from boutique.functions.ranking import sequence_positions


def time_to_first_purchase(customers: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per customer id with a delivered order: earliest signup date, first order date, days between."""
    firsts = delivered.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    signups = (customers.groupBy(id_string("id").alias("customer_id"))
               .agg(F.min("signup_date").alias("signup_date")))
    return (signups.join(firsts, "customer_id", "inner")
            .select("customer_id", "signup_date", "first_order_date",
                    F.datediff("first_order_date", "signup_date").cast("int").alias("days_to_first_order")))


def inter_order_gaps(delivered: DataFrame) -> DataFrame:
    """Per delivered order: its 1-based position in the customer's sequence (by date, then order
    id as a string) and the days since the customer's previous delivered order."""
    seq = sequence_positions(delivered, ["customer_id"], ["order_date", "order_id"], lag_cols=["order_date"])
    same_customer = F.col("_prev_customer_id").eqNullSafe(F.col("customer_id")) & (F.col("_group_pos") > 0)
    previous = F.when(same_customer, F.col("_prev_order_date"))
    return seq.select("customer_id", "order_id", "order_date",
                      (F.col("_group_pos") + 1).cast("int").alias("order_number"),
                      previous.alias("previous_order_date"),
                      F.datediff("order_date", previous).cast("int").alias("days_since_previous"))


def _first_orders(delivered: DataFrame) -> DataFrame:
    """(customer_id, first_order_id, first_order_date): earliest by date, then order id."""
    first = F.min(F.struct("order_date", "order_id"))
    return (delivered.groupBy("customer_id").agg(first.alias("_first"))
            .select("customer_id", F.col("_first.order_id").alias("first_order_id"),
                    F.col("_first.order_date").alias("first_order_date")))


def monthly_active_customers(delivered: DataFrame) -> DataFrame:
    """Per month with a delivered order: active customers, first-time buyers, returning buyers."""
    firsts = _first_orders(delivered).select("customer_id", month_start("first_order_date").alias("_first_month"))
    monthly = delivered.select("customer_id", month_start("order_date").alias("month")).distinct()
    return (monthly.join(firsts, "customer_id", "inner")
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("active_customers"),
                 F.count(F.when(F.col("_first_month") == F.col("month"), 1)).alias("new_customers"))
            .withColumn("returning_customers", F.col("active_customers") - F.col("new_customers")))


def new_vs_returning_revenue(delivered: DataFrame, financials: DataFrame) -> DataFrame:
    """Monthly net revenue of customers' first delivered orders versus their later ones."""
    orders = delivered.join(financials.select("order_id", "order_revenue_ht_eur"), "order_id", "inner")
    firsts = _first_orders(orders).select("customer_id", "first_order_id")
    flagged = orders.join(firsts, "customer_id", "inner").withColumn(
        "_is_first", F.col("order_id") == F.col("first_order_id"))
    rev = F.col("order_revenue_ht_eur")
    return (flagged.groupBy(month_start("order_date").alias("month"))
            .agg(F.count(F.when(F.col("_is_first"), 1)).alias("first_orders"),
                 F.count(F.when(~F.col("_is_first"), 1)).alias("repeat_orders"),
                 F.coalesce(F.sum(F.when(F.col("_is_first"), rev)), F.lit(0.0)).alias("first_order_revenue_ht_eur"),
                 F.coalesce(F.sum(F.when(~F.col("_is_first"), rev)), F.lit(0.0)).alias("repeat_order_revenue_ht_eur")))


def customer_360(customers: DataFrame, lifetime_value: DataFrame, segments: DataFrame,
                 stg_web_sessions: DataFrame, stg_emails: DataFrame) -> DataFrame:
    """One profile per customer id: lifetime orders and value, RFM segment, web visits, e-mail opens
    and clicks.  Each source is aggregated per customer first, then joined on customer_id."""
    ids = customers.select(id_string("id").alias("customer_id")).distinct()
    value = (lifetime_value.groupBy("customer_id")
             .agg(F.first("lifetime_orders_count").alias("lifetime_orders_count"),
                  F.first("lifetime_value_ht_eur").alias("lifetime_value_ht_eur")))
    segment = segments.select("customer_id", F.col("Customer_Segment").alias("customer_segment"))
    visits = (stg_web_sessions.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("sessions"), F.max("session_date").alias("last_session_date")))
    mails = (stg_emails.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.countDistinct(F.when(F.col("email_event") == "opened", F.col("email_id"))).alias("emails_opened"),
                  F.countDistinct(F.when(F.col("email_event") == "clicked", F.col("email_id"))).alias("emails_clicked")))
    return (ids.join(value, "customer_id", "left")
            .join(segment, "customer_id", "left")
            .join(visits, "customer_id", "left")
            .join(mails, "customer_id", "left")
            .select("customer_id", "lifetime_orders_count", "lifetime_value_ht_eur", "customer_segment",
                    F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
                    "last_session_date",
                    F.coalesce(F.col("emails_opened"), F.lit(0)).cast("long").alias("emails_opened"),
                    F.coalesce(F.col("emails_clicked"), F.lit(0)).cast("long").alias("emails_clicked")))


def repeat_purchase_curve(delivered: DataFrame) -> DataFrame:
    """Share of first-time buyers who have ordered again within each number of days after their first order.

    The product-limit estimate: on each day only buyers who have been followed that long and haven't
    ordered again yet count as at risk, so buyers who came recently don't pull the curve down.  They
    are followed to the latest order of all.  ``delivered`` has a row per order.  Returns a row for each
    number of days after which somebody came back.

    Orders are first counted per customer and day, so what is gathered per customer is bounded by days.
    """
    days = delivered.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("orders"))
    first = F.min(F.struct("order_date", "orders")).alias("first")
    firsts = days.groupBy("customer_id").agg(first, F.sort_array(F.collect_list("order_date")).alias("days"))
    second = F.when(F.col("first.orders") > 1, F.col("first.order_date")).otherwise(F.get("days", F.lit(1)))
    latest = days.agg(F.max("order_date").alias("end"))
    waits = firsts.join(latest).select(
        F.datediff(second, "first.order_date").alias("wait"), F.datediff("end", "first.order_date").alias("follow_up"))
    # From here on there is one row per number of days.
    leaving = waits.groupBy(F.coalesce("wait", "follow_up").alias("days_since_first")).agg(
        F.count(F.lit(1)).alias("leaving"), F.count("wait").alias("repeat_buyers"))
    later = Window.orderBy(F.desc("days_since_first"))
    so_far = Window.orderBy("days_since_first")
    at_risk = leaving.withColumn("at_risk", F.sum("leaving").over(later)).where("repeat_buyers > 0")
    return at_risk.select("days_since_first", "at_risk", "repeat_buyers",
                          (1 - F.product(1 - F.col("repeat_buyers") / F.col("at_risk")).over(so_far)).alias("repeat_share"))
