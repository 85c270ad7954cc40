"""VAT figures against exact fractions and a plain loop over all lines."""

from __future__ import annotations

import datetime
from collections import defaultdict
from fractions import Fraction

import pytest

from boutique import jobs
from boutique.operators.finance import vat_by_country
from boutique.plans.layers import Layers
from boutique.plans.vat_return import VatRate, checked_rates, vat_return_quarterly

RATES = {"France": Fraction("0.2"), "Belgique": Fraction("0.21"), "Suisse": Fraction("0.081"), "Luxembourg": Fraction("0.17")}


def exact_tax(price: float, rate: Fraction) -> Fraction:
    cents = abs(Fraction(repr(price))) * 100 * rate / (1 + rate)
    rounded = (cents + Fraction(1, 2)).__floor__()
    return Fraction(rounded if price >= 0 else -rounded, 100)


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_expected_tax_is_exact_on_every_line(spark, request, folder):
    lines = jobs.vat_by_country(spark, request.getfixturevalue(folder)).collect()
    assert any(line.country in RATES for line in lines)
    for line in lines:
        rate, price, recorded = RATES.get(line.country), line.unit_price_paid_ttc_eur, line.unit_tax_amount_eur
        assert line.vat_rate == (None if rate is None else float(rate))
        expected = None if rate is None or price is None else exact_tax(price, rate)
        assert line.expected_unit_tax_eur == (None if expected is None else float(expected))
        assert line.tax_gap_eur == (None if expected is None or recorded is None else float(Fraction(repr(recorded)) - expected))


def test_prices_just_beside_half_a_cent(spark):
    # The tax in 76.41 is exactly 12.735 and is rounded up; the next price stays just below.
    prices = [76.41, 76.40999999998857, 76.41000000000001, -76.41, 0.03, 0.0, 1e9, 0.29999999999999999]
    items = spark.createDataFrame([(i, 1, 1, 1, "Delivered", p, 0.01, 1.0) for i, p in enumerate(prices)],
                                  "item_id long, order_id long, product_id long, quantity long, item_status string, "
                                  "unit_price_paid_ttc_eur double, unit_tax_amount_eur double, unit_cost_eur double")
    orders = spark.createDataFrame([(1, 1, datetime.date(2024, 1, 1))], "order_id long, customer_id long, order_date date")
    customers = spark.createDataFrame([(1, "France")], "customer_id long, country string")
    found = {row.item_id: row.expected_unit_tax_eur for row in vat_by_country(items, orders, customers).collect()}
    assert found == {i: float(exact_tax(p, RATES["France"])) for i, p in enumerate(prices)}
    assert found[0] == 12.74 and found[1] == 12.73


def test_monthly_gaps_add_up_the_lines(spark, odd):
    stg = Layers(spark, odd).stg
    quantity = {row.item_id: row.quantity for row in stg.order_items.collect()}
    dates = defaultdict(set)
    for row in stg.orders.collect():
        dates[row.order_id].add(row.order_date)
    expected = defaultdict(lambda: [0, 0, 0, 0.0])
    for line in jobs.vat_by_country(spark, odd).collect():
        (day,) = dates.get(line.order_id, {None})
        month = expected[line.country, day and day.replace(day=1)]
        month[0] += 1
        month[1] += line.vat_rate is not None
        if line.tax_gap_eur is not None:
            month[2] += abs(line.tax_gap_eur) >= 0.01
            month[3] += line.tax_gap_eur * (quantity[line.item_id] or 0)
    found = {(row.country, row.order_month): list(row)[2:] for row in jobs.vat_gap_by_country(spark, odd).collect()}
    assert set(found) == set(expected)
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=1e-6)


def rate_on(country, day):
    """Rates in force, told apart by hand."""
    if country is None or day is None:
        return None
    return {"france": 0.2, "belgique": 0.21, "suisse": 0.077 if day.year < 2024 else 0.081,
            "luxembourg": 0.16 if day.year == 2023 else 0.17}.get(country)


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_return_equals_a_plain_loop(spark, request, folder):
    raw = Layers(spark, request.getfixturevalue(folder)).raw
    named = defaultdict(set)
    for row in raw.customers.collect():
        named[row.id].add(row.country and row.country.strip(" ").lower().replace("belgië", "belgique"))
    orders = {row.id: row for row in raw.orders.collect()}
    expected = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for line in {row.item_id: row for row in raw.order_items.collect()}.values():
        order = orders.get(line.order_id)
        if order is None or line.item_status in (None, "Cancelled"):
            continue
        countries = named.get(order.customer_id, set()) - {None}
        country = countries.pop() if len(countries) == 1 else None
        day = order.order_date
        quarter = day and day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)
        rate = rate_on(country, day)
        group = expected[quarter, country, rate]
        gross = (line.unit_price_paid_ttc or 0) * (line.quantity or 0)
        group[0] += 1
        group[1] += gross
        group[2] += gross * (rate or 0) / (1 + (rate or 0))
        group[3] += (line.unit_tax_amount or 0) * (line.quantity or 0)
    found = vat_return_quarterly(raw.customers, raw.orders.union(raw.orders), raw.order_items.union(raw.order_items)).collect()
    assert len(found) == len(expected)
    for row in found:
        lines, sales, due, recorded = expected[row.quarter, row.country, row.vat_rate]
        assert (row.lines, row.sales_ttc_eur, row.vat_recorded_eur) == pytest.approx((lines, sales, recorded), abs=1e-6)
        assert row.vat_due_eur == (None if row.vat_rate is None else pytest.approx(due, abs=1e-6))


def test_overlapping_rates_are_refused():
    day = datetime.date
    checked_rates([VatRate("a", 0.1, None, day(2023, 12, 31)), VatRate("a", 0.2, day(2024, 1, 1)), VatRate("b", 0.3)])
    with pytest.raises(ValueError, match="'a' overlap on 2023-12-31"):
        checked_rates([VatRate("a", 0.2, day(2023, 12, 31)), VatRate("a", 0.1, None, day(2023, 12, 31))])
    with pytest.raises(ValueError, match="before it starts"):
        checked_rates([VatRate("a", 0.2, day(2024, 1, 2), day(2024, 1, 1))])
