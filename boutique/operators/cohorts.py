"""Customer lifetime value, the delivered-order base and signup-cohort analyses.

Per-customer work groups on customer_id with map-side partial aggregation, so the
guest-checkout account (a hot key) is pre-aggregated before any shuffle.  Cohort
tables are keyed by (signup month, month index): their size grows with the
calendar span, not with the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from boutique.functions.columns import month_index, month_start, ratio
from boutique.operators.finance import DELIVERED, kept_lines


def mart_customer_lifetime_value(stg_customers: DataFrame, stg_orders: DataFrame,
                                 financials: DataFrame, delivered_status: str = DELIVERED) -> DataFrame:
    """Per customer row: signup cohort, channel, and lifetime delivered orders, value, margin, duration.

    Delivered orders (status equal to ``delivered_status``, case and spaces kept) with a
    financial row are aggregated per customer first, then left-joined to every customer
    row, so customers without orders get 0, 0, 0 and a NULL duration.
    """
    return lifetime_values(stg_customers, delivered_order_facts(stg_orders, financials, delivered_status))


def delivered_order_facts(stg_orders: DataFrame, financials: DataFrame, delivered_status: str = DELIVERED) -> DataFrame:
    """Per delivered order row with financials: order, customer, date, net value, margin."""
    return (stg_orders.where(F.col("order_status") == F.lit(delivered_status))
            .select("order_id", "customer_id", "order_date")
            .join(financials.select("order_id", "order_revenue_ht_eur", "order_net_margin_eur"), "order_id", "inner"))


def lifetime_values(stg_customers: DataFrame, facts: DataFrame) -> DataFrame:
    """The lifetime value mart from the facts of ``delivered_order_facts``."""
    per_customer = (
        facts.groupBy("customer_id")
        .agg(F.count("order_id").alias("number_of_orders"),
             F.min("order_date").alias("first_order_date"),
             F.max("order_date").alias("last_order_date"),
             F.sum("order_revenue_ht_eur").alias("lifetime_value_ht_eur"),
             F.sum("order_net_margin_eur").alias("lifetime_margin_eur")))
    return (stg_customers.join(per_customer, "customer_id", "left")
            .select(F.col("customer_id").cast("string").alias("customer_id"), "signup_date",
                    month_start("signup_date").alias("cohorte_mois"),
                    "acquisition_channel", "country",
                    F.coalesce(F.col("number_of_orders"), F.lit(0)).cast("long").alias("lifetime_orders_count"),
                    F.coalesce(F.col("lifetime_value_ht_eur"), F.lit(0.0)).alias("lifetime_value_ht_eur"),
                    F.coalesce(F.col("lifetime_margin_eur"), F.lit(0.0)).alias("lifetime_margin_eur"),
                    F.datediff("last_order_date", "first_order_date").cast("long")
                    .alias("customer_active_duration_days")))


def order_values(enriched: DataFrame) -> DataFrame:
    """Net value per order over all its lines (any item status), NULL amounts as 0."""
    return (enriched.groupBy("order_id")
            .agg(F.coalesce(F.sum("total_ht_eur"), F.lit(0.0)).alias("total_ht_eur")))


def delivered_order_base(stg_orders: DataFrame, enriched: DataFrame, stg_customers: DataFrame,
                         delivered_status: str = DELIVERED, exclude_cancelled_items: bool = False) -> DataFrame:
    """Delivered orders with their net value over all lines, signup date and month index.

    Inner joins: an order needs at least one line and a known customer; repeated order
    or customer rows multiply.  The inputs may carry their ids as stored integers (all of
    them alike); ids are strings in the output either way.  month_index counts calendar months from the signup month
    to the order month and is negative for orders before signup.  By default the value
    counts every line, cancelled ones included; ``exclude_cancelled_items`` values orders
    over their non-cancelled lines only, as the finance marts do.
    """
    orders = stg_orders.where(F.col("order_status") == F.lit(delivered_status))
    signups = stg_customers.select("customer_id", "signup_date")
    lines = kept_lines(enriched) if exclude_cancelled_items else enriched
    ids = ("order_id", "customer_id", "session_id")
    staged = [F.col(c).cast("string").alias(c) if c in ids else F.col(c) for c in stg_orders.columns]
    return (orders.join(order_values(lines), "order_id", "inner")
            .join(signups, "customer_id", "inner")
            .select(*staged, "total_ht_eur", "signup_date",
                    month_start("signup_date").alias("cohort_month"),
                    month_start("order_date").alias("order_month"),
                    month_index("order_date", "signup_date").alias("month_index")))


def cohort_activity(base: DataFrame) -> DataFrame:
    """Distinct buying customers per (signup cohort month, month index)."""
    return (base.where(F.col("cohort_month").isNotNull() & F.col("month_index").isNotNull())
            .groupBy("cohort_month", "month_index")
            .agg(F.countDistinct("customer_id").alias("active_customers")))


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Each cell divided by its cohort's count at the smallest month index of the whole table.

    That index is normally 0, and negative when an order precedes its signup month.
    A cohort without a cell there gets NULL retention; ratios above 1 are kept.
    """
    first_index = activity.select(F.min("month_index")).scalar()
    base = (activity.where(F.col("month_index") == first_index)
            .select("cohort_month", F.col("active_customers").alias("_base")))
    return (activity.join(base, "cohort_month", "left")
            .select("cohort_month", "month_index", "active_customers",
                    ratio("active_customers", "_base").alias("retention")))


def signups_per_cohort(stg_customers: DataFrame) -> DataFrame:
    """Distinct signed-up customers per signup month (NULL signup dates dropped)."""
    return (stg_customers.where(F.col("signup_date").isNotNull())
            .groupBy(month_start("signup_date").alias("cohort_month"))
            .agg(F.countDistinct("customer_id").alias("signups")))


def cohort_retention_by_signups(activity: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Cohort cells divided by the cohort's number of signed-up customers."""
    return (activity.join(signups_per_cohort(stg_customers), "cohort_month", "left")
            .select("cohort_month", "month_index", "active_customers",
                    F.coalesce(F.col("signups"), F.lit(0)).cast("long").alias("signups"),
                    ratio("active_customers", "signups").alias("retention")))


def cohort_retention_matrix(retention: DataFrame) -> DataFrame:
    """Wide form: one row per cohort month, one column ``month_<k>`` per month index.

    The month indexes are read first (a small distinct list bounded by the calendar
    span), so the pivot has a fixed column list; empty cells are NULL.
    """
    indexes = sorted(r[0] for r in retention.select("month_index").distinct().collect())
    wide = (retention.groupBy("cohort_month")
            .pivot("month_index", indexes)
            .agg(F.first("retention")))
    return wide.select("cohort_month", *[F.col(str(k)).alias(f"month_{k}") for k in indexes])


def cohort_retention_matrix_long(retention: DataFrame) -> DataFrame:
    """The whole matrix as rows: each cohort month with every month index that any cohort has.

    Cells without buyers are NULL.  A cohort has at most one cell per month of the calendar span.
    """
    indexes = retention.select(F.collect_set("month_index")).scalar()
    cells = (retention.groupBy("cohort_month")
             .agg(F.map_from_entries(F.collect_list(F.struct("month_index", "retention"))).alias("_cells")))
    return (cells.select("cohort_month", "_cells", F.explode(indexes).alias("month_index"))
            .select("cohort_month", "month_index", F.try_element_at("_cells", F.col("month_index")).alias("retention")))


def cohort_cumulative_ltv(base: DataFrame, stg_customers: DataFrame, horizon: int = 24) -> DataFrame:
    """Average cumulative net value per signed-up customer, per cohort and month since signup.

    For each signup cohort, a gap-free grid of month indexes from 0 to the horizon or to
    the base's last order month, whichever comes first; cohorts after that month have no
    rows.  Orders before the signup month are not counted.
    """
    cells = (base.groupBy("cohort_month", "month_index", "order_month")
             .agg(F.sum("total_ht_eur").alias("_value")))
    # The last order month comes from the small cell table, not from another pass over orders.
    last_month = cells.select(F.max("order_month")).scalar()
    cohorts = signups_per_cohort(stg_customers)
    span = month_index(last_month, F.col("cohort_month"))
    grid = (cohorts.where(span >= 0)
            .select("cohort_month", "signups",
                    F.explode(F.sequence(F.lit(0), F.least(F.lit(horizon), span))).alias("month_index")))
    monthly = (cells.where(F.col("month_index").between(0, horizon))
               .groupBy("cohort_month", "month_index")
               .agg(F.sum("_value").alias("_value")))
    running = Window.partitionBy("cohort_month").orderBy("month_index").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (grid.join(monthly, ["cohort_month", "month_index"], "left")
            .select("cohort_month", F.col("month_index").cast("int").alias("month_index"),
                    F.col("signups").cast("long").alias("signups"),
                    F.sum(F.coalesce(F.col("_value"), F.lit(0.0))).over(running)
                    .alias("cumulative_value_ht_eur"))
            .withColumn("avg_ltv_per_customer", ratio("cumulative_value_ht_eur", "signups")))


def delivered_orders(stg_orders: DataFrame, delivered_status: str = DELIVERED) -> DataFrame:
    """Distinct delivered orders with a customer and a date: (order_id, customer_id, order_date).

    Rows of one order id are copies, so the distinct collapses them.
    """
    return (stg_orders.where((F.col("order_status") == F.lit(delivered_status))
                             & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .select("order_id", "customer_id", "order_date")
            .distinct())


def repeat_purchase_rate_by_cohort(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Per signup month: customers, buyers, repeat buyers (2+ delivered orders) and the rate."""
    orders_per_customer = (delivered_orders(stg_orders)
                           .groupBy("customer_id").agg(F.count("order_id").alias("_orders")))
    members = (stg_customers.where(F.col("signup_date").isNotNull())
               .select(month_start("signup_date").alias("cohort_month"), "customer_id")
               .distinct())
    return (members.join(orders_per_customer, "customer_id", "left")
            .groupBy("cohort_month")
            .agg(F.count("customer_id").alias("customers"),
                 F.count(F.when(F.col("_orders") >= 1, 1)).alias("buyers"),
                 F.count(F.when(F.col("_orders") >= 2, 1)).alias("repeat_buyers"))
            .withColumn("repeat_rate", ratio("repeat_buyers", "buyers")))


def lifetime_value_by_channel_cohort(lifetime_value: DataFrame) -> DataFrame:
    """Per (acquisition channel as stored, signup cohort month) of the lifetime value mart:
    customer rows, buyers (at least one delivered order), total net value and margin, and the
    average net value per customer row and per buyer.  NULL channel or month form groups."""
    buyer = F.col("lifetime_orders_count") > 0
    return (lifetime_value.groupBy("acquisition_channel", "cohorte_mois")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(buyer, 1)).alias("buyers"),
                 F.coalesce(F.sum("lifetime_value_ht_eur"), F.lit(0.0)).alias("lifetime_value_ht_eur"),
                 F.coalesce(F.sum("lifetime_margin_eur"), F.lit(0.0)).alias("lifetime_margin_eur"))
            .withColumn("avg_value_per_customer", ratio("lifetime_value_ht_eur", "customers"))
            .withColumn("avg_value_per_buyer", ratio("lifetime_value_ht_eur", "buyers")))
