"""The quarterly VAT return: taxable sales per country and rate, with rates that change over time.

Sales are summed per country and day before they meet the rates, so the interval join has a row per
country and day on one side and per rate on the other, whatever the number of order lines.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutique.functions.joins import left_join_nullable_key
from boutique.operators.finance import kept_lines
from boutique.plans.restatement import clean_customers, one_row_per_key


class VatRate(NamedTuple):
    """A country's rate from the first to the last day; None leaves that side open."""

    country: str
    rate: float
    first_day: datetime.date | None = None
    last_day: datetime.date | None = None


_date = datetime.date
# Rates by country name as cleaned: without outer spaces and in lower case.
VAT_RATES = (
    VatRate("france", 0.20),
    VatRate("belgique", 0.21),
    VatRate("suisse", 0.077, None, _date(2023, 12, 31)),
    VatRate("suisse", 0.081, _date(2024, 1, 1), None),
    VatRate("luxembourg", 0.17, None, _date(2022, 12, 31)),
    VatRate("luxembourg", 0.16, _date(2023, 1, 1), _date(2023, 12, 31)),
    VatRate("luxembourg", 0.17, _date(2024, 1, 1), None),
)


def checked_rates(rates: Iterable[VatRate]) -> list[VatRate]:
    """The rates with open sides closed; raises ValueError if two rates of a country hold on one day."""
    closed = [rate._replace(first_day=rate.first_day or _date.min, last_day=rate.last_day or _date.max) for rate in rates]
    in_order = sorted(closed, key=lambda rate: (rate.country, rate.first_day))
    for rate in in_order:
        if rate.last_day < rate.first_day:
            raise ValueError(f"VAT rate {rate.rate} of {rate.country!r} ends before it starts")
    for earlier, later in pairwise(in_order):
        if earlier.country == later.country and later.first_day <= earlier.last_day:
            raise ValueError(f"VAT rates {earlier.rate} and {later.rate} of {later.country!r} overlap on {later.first_day}")
    return in_order


def vat_return_quarterly(customers: DataFrame, orders: DataFrame, order_items: DataFrame,
                         rates: Iterable[VatRate] = VAT_RATES) -> DataFrame:
    """Sales, VAT due and VAT recorded per quarter, country and the rate in force on the order date.

    Takes the raw tables.  Each line that isn't cancelled counts once if its order exists, whatever the
    order's status; copies of rows change nothing.  A customer whose rows name different countries has
    none.  Lines without a country, a date or a rate form groups of their own, without VAT due.
    """
    spark = order_items.sparkSession
    periods = spark.createDataFrame(checked_rates(rates), "country string, vat_rate double, first_day date, last_day date")
    gross, tax = F.col("unit_price_paid_ttc") * F.col("quantity"), F.col("unit_tax_amount") * F.col("quantity")
    per_order = (kept_lines(one_row_per_key(order_items, "item_id")).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum(gross).alias("gross"), F.sum(tax).alias("tax")))
    placed = (one_row_per_key(orders, "id").select(F.col("id").alias("order_id"), "customer_id", "order_date")
              .join(per_order, "order_id"))
    countries = clean_customers(customers).select(F.col("id").alias("customer_id"), "country")
    daily = (left_join_nullable_key(placed, countries, "customer_id").groupBy("country", "order_date")
             .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "gross", "tax")]))
    in_force = (daily["country"] == periods["country"]) & daily["order_date"].between(periods["first_day"], periods["last_day"])
    rated = daily.join(periods, in_force, "left").select(
        F.date_trunc("quarter", "order_date").cast("date").alias("quarter"), daily["country"], "vat_rate", "lines", "gross", "tax")
    return (rated.groupBy("quarter", "country", "vat_rate")
            .agg(F.sum("lines").alias("lines"), F.sum("gross").alias("sales_ttc_eur"), F.sum("tax").alias("vat_recorded_eur"))
            .select("quarter", "country", "vat_rate", "lines", "sales_ttc_eur",
                    (F.col("sales_ttc_eur") * F.col("vat_rate") / (1 + F.col("vat_rate"))).alias("vat_due_eur"), "vat_recorded_eur"))
