"""Buyer counts from stored summaries stay within 5% of exact counts."""

from __future__ import annotations

from collections import defaultdict

import pytest

from boutique import jobs
from boutique.operators.buyers import buyers_over_any_months, store_daily_buyers
from boutique.plans.layers import Layers


def check(found, orders):
    months = defaultdict(set)
    for customer, day in orders:
        months[day.replace(day=1)].add(customer)
    expected = {}
    for first in months:
        for last in months:
            if first <= last:
                between = set().union(*(buyers for month, buyers in months.items() if first <= month <= last))
                expected[first, last] = len(between), len(months[first] & months[last]), len(months[first] | months[last])
    assert {(row.from_month, row.to_month) for row in found} == set(expected)
    for row in found:
        between, both, either = expected[row.from_month, row.to_month]
        assert abs(row.buyers_in_range - between) <= 0.05 * between
        assert abs(row.buyers_in_both - both) <= 0.05 * either


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_counts_of_all_spans(spark, request, folder):
    raw_folder = request.getfixturevalue(folder)
    orders = [(row.customer_id, row.order_date) for row in Layers(spark, raw_folder).raw.orders.collect()
              if row.status == "Delivered" and row.customer_id is not None and row.order_date is not None]
    check(jobs.buyers_over_any_months(spark, raw_folder).collect(), orders)


def test_more_buyers_than_a_summary_holds(spark, tmp_path):
    # Made-up orders: most buyers of a month come back in the next, and May has none.
    orders = spark.range(150_000).selectExpr(
        "id % 60000 AS customer_id", "make_date(2024, cast(array(1, 2, 3, 6)[cast(id div 40000 AS int)] AS int), 1 + cast(id % 28 AS int)) AS order_date")
    daily = store_daily_buyers(orders, str(tmp_path / "daily"))
    check(buyers_over_any_months(daily).collect(), [tuple(row) for row in orders.collect()])
    assert daily.selectExpr("max(length(buyers))").first()[0] < 200_000
