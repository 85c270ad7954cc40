"""Where the revenue of the raw order lines went on its way into each mart.

A mart leaves out some lines and, where orders, customers or visits are stored twice, counts others again.
How often it counts a line follows from the number of rows it is joined with, so lines are summed per
order first and meet one row of counts per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutique.functions.joins import left_join_nullable_key
from boutique.operators.finance import CANCELLED, DELIVERED

# Each mart and its column of net revenue.
MART_REVENUE = {
    "mart_finance_dashboard": "order_revenue_ht_eur",
    "mart_marketing_attribution": "order_revenue_ht_eur",
    "mart_customer_lifetime_value": "lifetime_value_ht_eur",
}
# Why a mart leaves out a line, the first that holds.
LEFT_OUT = ("cancelled", "unknown_order", "not_delivered", "unknown_customer")
# Sums of doubles depend on their order in the last digits: this share of all amounts added up is allowed.
ROUNDING = 1e-9


class ReconciliationError(RuntimeError):
    """The lines that a mart should count don't add up to its revenue."""


def _rows_per_key(df: DataFrame, key: str, out: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def uses_per_order(stg_orders: DataFrame, stg_customers: DataFrame, stg_web_sessions: DataFrame) -> DataFrame:
    """Per order id: in how many rows of each mart its revenue is, and whether it was delivered."""
    orders = left_join_nullable_key(stg_orders.select("order_id", "customer_id", "session_id", "order_status"),
                                    _rows_per_key(stg_customers, "customer_id", "customers"), "customer_id")
    orders = left_join_nullable_key(orders, _rows_per_key(stg_web_sessions, "session_id", "visits"), "session_id")
    delivered = F.coalesce(F.col("order_status") == DELIVERED, F.lit(False))
    customers = F.coalesce("customers", F.lit(0))
    return orders.groupBy("order_id").agg(
        F.sum(customers).alias("mart_finance_dashboard"), F.sum(F.coalesce("visits", F.lit(1))).alias("mart_marketing_attribution"),
        F.sum(F.when(delivered, customers).otherwise(0)).alias("mart_customer_lifetime_value"), F.max(delivered).alias("delivered"))


def lines_per_mart(enriched: DataFrame, uses: DataFrame) -> DataFrame:
    """Lines and their net amounts per mart, number of times counted, and reason if that is 0."""
    kept = F.coalesce(F.col("item_status") != CANCELLED, F.lit(False))
    # Copies are rare, so merging them before the shuffle as well would sort large inputs for nothing.
    distinct = enriched.repartition("item_id").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("order_id", kept.alias("kept"), F.coalesce("total_ht_eur", F.lit(0.0)).alias("worth"))).alias("line"))
    per_order = (distinct.groupBy("line.order_id", "line.kept", "copies")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("line.worth").alias("worth")))
    known = per_order.join(uses, "order_id", "left")

    def use(mart: str) -> Column:
        counted = F.when(F.col("kept"), F.col("copies") * F.coalesce(mart, F.lit(0))).otherwise(0)
        reason = F.when(~F.col("kept"), "cancelled").when(F.col("delivered").isNull(), "unknown_order")
        if mart == "mart_customer_lifetime_value":
            reason = reason.when(~F.col("delivered"), "not_delivered")
        return F.struct(F.lit(mart).alias("mart"), counted.alias("counted"), F.when(counted == 0, reason.otherwise("unknown_customer")).alias("reason"))

    return known.select("lines", "worth", F.inline(F.array(*[use(mart) for mart in MART_REVENUE])))


def revenue_reconciliation(enriched: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame, stg_web_sessions: DataFrame,
                           marts: dict[str, DataFrame]) -> DataFrame:
    """Per mart, seven rows from the worth of all lines to the mart's own total.

    Lines left out are negative, lines counted again positive.  Copies of a line are one line, and a
    missing amount is 0.  Raises ReconciliationError if the parts don't add up to a mart's total, for
    instance because ``marts`` holds stored tables older than the other inputs.
    """
    lines, worth, counted = F.col("lines"), F.col("worth"), F.col("counted")
    parts = {"all_lines": (F.lit(True), worth), **{reason: (F.col("reason") == reason, -worth) for reason in LEFT_OUT},
             "counted_again": (counted > 1, worth * (counted - 1)), "mart_total": (counted > 0, worth * counted)}
    sums = [F.struct(F.coalesce(F.sum(F.when(holds, lines)), F.lit(0)), F.coalesce(F.sum(F.when(holds, amount)), F.lit(0.0))).alias(part)
            for part, (holds, amount) in parts.items()]
    size = F.sum(F.abs(worth) * (counted + 1)).alias("size")
    uses = uses_per_order(stg_orders, stg_customers, stg_web_sessions)
    found = {row.mart: row for row in lines_per_mart(enriched, uses).groupBy("mart").agg(*sums, size).collect()}

    rows = []
    for mart, revenue in MART_REVENUE.items():
        total = marts[mart].agg(F.sum(revenue)).first()[0] or 0.0
        amounts = {part: tuple(found[mart][part]) if mart in found else (0, 0.0) for part in parts}
        explained = sum(amount for part, (_, amount) in amounts.items() if part != "mart_total")
        if abs(explained - total) > 0.005 + ROUNDING * (found[mart].size if mart in found else 0):
            raise ReconciliationError(f"{mart} holds {total:.2f} EUR of revenue, but its order lines add up to {explained:.2f}")
        amounts["mart_total"] = (amounts["mart_total"][0], total)
        rows += [(mart, part, count, amount + 0.0) for part, (count, amount) in amounts.items()]
    return enriched.sparkSession.createDataFrame(rows, "mart string, reason string, lines long, amount_ht_eur double")
