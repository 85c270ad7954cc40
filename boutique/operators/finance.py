"""Order-line amounts, per-order financials and the finance mart.

``int_order_items_enriched`` is a narrow projection of the lines.
``int_orders_financial_aggregated`` is one aggregation keyed on order_id: Spark
combines partial sums map-side, so a huge order or a hot product never reaches
one task unaggregated.  The finance mart joins orders to their financials (both
keyed on order_id) and then to customers; the guest-checkout account holds a
large share of orders, which adaptive execution's skew-join handling splits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutique.functions.columns import ratio
from boutique.functions.joins import left_join_nullable_key

# Item status whose lines are excluded from order financials (case-sensitive).
CANCELLED = "Cancelled"
# Order status counted as a completed sale (case-sensitive).
DELIVERED = "Delivered"

ORDER_MEASURES = [
    "total_items_ordered",
    "order_revenue_ttc_eur",
    "order_revenue_ht_eur",
    "order_tax_eur",
    "order_total_cost_eur",
    "order_net_margin_eur",
]


def int_order_items_enriched(stg_order_items: DataFrame) -> DataFrame:
    """Per line: gross, tax, net (tax excluded), cost and margin amounts.

    With unit price p, unit tax t, unit cost c and quantity q: gross p*q, tax t*q,
    net (p-t)*q, cost c*q, margin (p-t-c)*q.  No filter; NULL operands give NULL.
    """
    p = F.col("unit_price_paid_ttc_eur")
    t = F.col("unit_tax_amount_eur")
    c = F.col("unit_cost_eur")
    q = F.col("quantity")
    return stg_order_items.select(
        "item_id", "order_id", "product_id", "quantity", "item_status",
        (p * q).alias("total_ttc_eur"),
        (t * q).alias("total_tax_eur"),
        ((p - t) * q).alias("total_ht_eur"),
        (c * q).alias("total_cost_eur"),
        ((p - t - c) * q).alias("net_margin_eur"),
    )


def kept_lines(enriched: DataFrame, excluded_status: str = CANCELLED) -> DataFrame:
    """Lines whose status differs from ``excluded_status``; a NULL status is dropped too."""
    return enriched.where(F.col("item_status") != F.lit(excluded_status))


def int_orders_financial_aggregated(enriched: DataFrame, excluded_status: str = CANCELLED,
                                    ids_as_strings: bool = True) -> DataFrame:
    """Per order: number of non-cancelled lines and the five money sums over them.

    Sums skip NULL amounts and are NULL when every amount is NULL.  The lines may carry
    their order ids as stored integers: the id is then cast to its string form once per
    order, after the aggregation, rather than once per line.
    """
    return (kept_lines(enriched, excluded_status)
            .groupBy("order_id")
            .agg(F.count("item_id").alias("total_items_ordered"),
                 F.sum("total_ttc_eur").alias("order_revenue_ttc_eur"),
                 F.sum("total_ht_eur").alias("order_revenue_ht_eur"),
                 F.sum("total_tax_eur").alias("order_tax_eur"),
                 F.sum("total_cost_eur").alias("order_total_cost_eur"),
                 F.sum("net_margin_eur").alias("order_net_margin_eur"))
            .withColumn("order_id", F.col("order_id").cast("string") if ids_as_strings else F.col("order_id")))


def mart_finance_dashboard(stg_orders: DataFrame, financials: DataFrame,
                           stg_customers: DataFrame) -> DataFrame:
    """Per order: attributes, customer demographics and financials; all statuses.

    Inner joins on order_id and customer_id: orders without a non-cancelled line
    or without a known customer are absent; repeated rows multiply.  The inputs may carry
    their ids as stored integers; the order id is a string in the output either way.
    """
    orders = stg_orders.select("order_id", "customer_id", "order_date", "order_status",
                               "payment_method", "discount_code", "shipping_fees_eur")
    customers = stg_customers.select("customer_id", "country", "customer_age", "customer_gender")
    return (orders.join(financials, "order_id", "inner")
            .join(customers, "customer_id", "inner")
            .select(F.col("order_id").cast("string").alias("order_id"), "order_date", "order_status", "country",
                    "customer_age",
                    "customer_gender", "payment_method", "discount_code", "shipping_fees_eur",
                    *ORDER_MEASURES))


# VAT by customer country, as decimal strings (rate, not rate + 1).
DEFAULT_VAT_RATES = {"France": "0.20", "Belgique": "0.21", "Suisse": "0.081", "Luxembourg": "0.17"}


def _vat_rate(country, rates: dict[str, str]):
    rate = None
    for name, value in rates.items():
        lit = F.lit(Decimal(value)).cast("decimal(4,3)")
        rate = F.when(country == F.lit(name), lit) if rate is None else rate.when(country == F.lit(name), lit)
    return rate


LINE_COLUMNS = ["item_id", "order_id", "quantity", "unit_price_paid_ttc_eur", "unit_tax_amount_eur"]


def order_lines_with_country(stg_order_items: DataFrame, stg_orders: DataFrame,
                             stg_customers: DataFrame) -> DataFrame:
    """Every line with its order's date and its customer's country (left joins; repeats multiply).

    Lines whose order names no customer skip the customer join instead of gathering under
    a NULL key.
    """
    orders = stg_orders.select("order_id", "customer_id", "order_date")
    customers = stg_customers.select("customer_id", "country")
    # The second join hashes every column it is given, so the lines bring only those of the VAT check.
    lines = stg_order_items.select(*LINE_COLUMNS).join(orders, "order_id", "left")
    return left_join_nullable_key(lines, customers, "customer_id")


def _tax_to_the_cent(price, rate):
    """Tax contained in a price, rounded to the cent with halves away from zero, as an exact decimal.

    A decimal quotient would itself be rounded first.  Whole half cents are counted instead, which
    integer division gives exactly, and an odd one is rounded up.
    """
    thousandths = (rate * 1000).cast("decimal(3,0)")
    half_cents = F.call_function("div", F.abs(price.cast("decimal(31,18)")) * (thousandths * F.lit(200)).cast("decimal(6,0)"),
                                 thousandths + 1000)
    cents = F.call_function("div", half_cents + 1, F.lit(2)) * F.signum(price).cast("long")
    return cents.cast("decimal(18,0)") * F.lit(Decimal("0.01"))


VAT_COLUMNS = ["item_id", "order_id", "country", "vat_rate", "unit_price_paid_ttc_eur",
               "unit_tax_amount_eur", "expected_unit_tax_eur", "tax_gap_eur"]


def vat_by_country(stg_order_items: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame,
                   rates: dict[str, str] | None = None) -> DataFrame:
    """Per line: the VAT its customer's country implies for the paid unit price, and the gap
    from the recorded unit tax."""
    return vat_lines(stg_order_items, stg_orders, stg_customers, rates).select(*VAT_COLUMNS)


def vat_lines(stg_order_items: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame,
              rates: dict[str, str] | None = None) -> DataFrame:
    """The VAT check of every line, with the line's quantity and the order date kept for grouping.

    expected = p * rate / (1 + rate), rounded to the cent with halves away from zero and computed
    exactly on all digits of p; unknown countries have no rate.  The inputs may carry their ids as
    stored integers; ids are strings in the output either way.
    """
    rates = rates or DEFAULT_VAT_RATES
    joined = order_lines_with_country(stg_order_items, stg_orders, stg_customers)
    rate = _vat_rate(F.col("country"), rates)
    expected = _tax_to_the_cent(F.col("unit_price_paid_ttc_eur"), rate)
    recorded = F.col("unit_tax_amount_eur").cast("decimal(31,18)")
    return joined.select(
        "item_id", "order_id", "country", rate.cast("double").alias("vat_rate"),
        "unit_price_paid_ttc_eur", "unit_tax_amount_eur",
        expected.cast("double").alias("expected_unit_tax_eur"),
        (recorded - expected).cast("double").alias("tax_gap_eur"),
        "quantity", "order_date")


def vat_gap_by_country(vat_lines: DataFrame, tolerance_eur: float = 0.01) -> DataFrame:
    """Per (country, order month): lines, lines with a rate, lines whose recorded tax is off by a
    cent or more, and the total gap (gap times quantity).  The gaps must be exact, as those of
    ``vat_lines`` are: one of 0.0099996 doesn't count.
    """
    gap = F.col("tax_gap_eur")
    return (vat_lines.groupBy("country", F.trunc("order_date", "month").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("vat_rate").alias("lines_with_rate"),
                 F.count(F.when(F.abs(gap) >= tolerance_eur, 1)).alias("mismatched_lines"),
                 F.coalesce(F.sum(gap * F.col("quantity")), F.lit(0.0)).alias("tax_gap_eur")))


def finance_kpis(finance_mart: DataFrame, by: tuple[str, ...] = ("order_month", "country")) -> DataFrame:
    """Orders, net revenue, margin and margin rate per group of the finance mart (all statuses)."""
    mart = finance_mart.withColumn("order_month", F.trunc("order_date", "month"))
    return (mart.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("order_revenue_ht_eur"), F.lit(0.0)).alias("net_revenue_ht_eur"),
                 F.coalesce(F.sum("order_net_margin_eur"), F.lit(0.0)).alias("net_margin_eur"))
            .withColumn("margin_rate", ratio("net_margin_eur", "net_revenue_ht_eur")))


def finance_kpis_rollup(finance_mart: DataFrame) -> DataFrame:
    """Finance KPIs per (month, country), per month, and overall, from one ROLLUP aggregation.

    The grouping id tells a subtotal row from a group whose month or country is NULL.
    """
    mart = finance_mart.withColumn("order_month", F.trunc("order_date", "month"))
    level = (F.when(F.grouping_id() == 0, "month_country")
             .when(F.grouping_id() == 1, "month")
             .otherwise("all"))
    return (mart.rollup("order_month", "country")
            .agg(level.alias("level"),
                 F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("order_revenue_ht_eur"), F.lit(0.0)).alias("net_revenue_ht_eur"),
                 F.coalesce(F.sum("order_net_margin_eur"), F.lit(0.0)).alias("net_margin_eur"))
            .select("level", "order_month", "country", "orders", "net_revenue_ht_eur", "net_margin_eur"))


# Order statuses counted as failed orders.
FAILED_STATUSES = ("Cancelled", "Returned")


def failure_rate_by_country(stg_orders: DataFrame, stg_customers: DataFrame,
                            statuses: tuple[str, ...] = FAILED_STATUSES, by_month: bool = False) -> DataFrame:
    """Share of orders whose status is one of ``statuses``, per customer country (and month).

    Reads the staged orders, so orders without lines count; orders of unknown customers are
    left out (inner join), repeated rows multiply.
    """
    keys = ["country"] + (["order_month"] if by_month else [])
    joined = (stg_orders.select("customer_id", "order_status", F.trunc("order_date", "month").alias("order_month"))
              .join(stg_customers.select("customer_id", "country"), "customer_id", "inner"))
    return (joined.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("order_status").isin(*statuses), 1)).alias("failed_orders"))
            .withColumn("failure_rate", ratio("failed_orders", "orders")))


def discount_code_performance(stg_orders: DataFrame, financials: DataFrame) -> DataFrame:
    """Orders, net revenue, margin and average order value per discount code as staged."""
    joined = stg_orders.select("order_id", "discount_code").join(financials, "order_id", "inner")
    return (joined.groupBy("discount_code")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("order_revenue_ht_eur"), F.lit(0.0)).alias("revenue_ht_eur"),
                 F.coalesce(F.sum("order_net_margin_eur"), F.lit(0.0)).alias("net_margin_eur"))
            .withColumn("avg_order_value_ht_eur", ratio("revenue_ht_eur", "orders")))


def order_status_mix_monthly(stg_orders: DataFrame) -> DataFrame:
    """Per order month and status as stored (case and spaces kept, NULL a group): order rows,
    their share of the month's rows, and shipping fees charged.  Shows the month's funnel of
    delivered, shipped, pending, cancelled and returned orders."""
    month = F.trunc("order_date", "month").alias("order_month")
    counts = (stg_orders.groupBy(month, "order_status")
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.coalesce(F.sum("shipping_fees_eur"), F.lit(0.0)).alias("shipping_fees_eur")))
    monthly = counts.groupBy(F.col("order_month").alias("_month")).agg(F.sum("orders").alias("_month_orders"))
    return (counts.join(monthly, counts["order_month"].eqNullSafe(monthly["_month"]), "inner")
            .select("order_month", "order_status", "orders",
                    ratio("orders", "_month_orders").alias("share_of_month"), "shipping_fees_eur"))
