"""The repeat-purchase curve equals the textbook estimate and hardly moves when the last months are cut off."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from boutique import jobs
from boutique.operators.cohorts import delivered_orders
from boutique.operators.lifecycle import repeat_purchase_curve
from boutique.plans.layers import Layers


def plain_curve(orders):
    days = defaultdict(list)
    for _, customer, day in sorted(orders, key=lambda order: order[2]):
        days[customer].append(day)
    end = max(day for _, _, day in orders)
    waits = [((d[1] - d[0]).days if len(d) > 1 else None, (end - d[0]).days) for d in days.values()]
    rows, staying = [], 1.0
    for t in sorted({wait for wait, _ in waits if wait is not None}):
        at_risk = sum(follow_up >= t and (wait is None or wait >= t) for wait, follow_up in waits)
        repeats = sum(wait == t for wait, _ in waits)
        staying *= 1 - repeats / at_risk
        rows.append((t, at_risk, repeats, pytest.approx(1 - staying)))
    return rows


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_curve_equals_the_textbook_estimate(spark, request, folder):
    raw_folder = request.getfixturevalue(folder)
    orders = {(row.id, row.customer_id, row.order_date) for row in Layers(spark, raw_folder).raw.orders.collect()
              if row.status == "Delivered" and row.customer_id is not None and row.order_date is not None}
    found = jobs.repeat_purchase_curve(spark, raw_folder).orderBy("days_since_first").collect()
    assert [tuple(row) for row in found] == plain_curve(orders)


def test_cutting_off_the_last_months_hardly_moves_the_curve(spark):
    # Made-up buyers, ten a day; each comes back after 30 days or not at all.
    start = datetime.date(2023, 1, 1)
    orders = [(10 * day + i, 10 * day + i, start + datetime.timedelta(day)) for day in range(600) for i in range(10)]
    orders += [(100_000 + order, customer, day + datetime.timedelta(30)) for order, customer, day in orders if customer % 4 == 0]
    table = spark.createDataFrame(orders, "order_id long, customer_id long, order_date date")
    for end in datetime.date(2024, 9, 1), datetime.date(2024, 1, 1), datetime.date(2023, 3, 1):
        row = repeat_purchase_curve(table.where(F.col("order_date") <= end)).collect()[-1]
        assert row.days_since_first == 30 and row.repeat_share == pytest.approx(0.25, abs=0.02)


def test_no_orders(spark, sf_small):
    orders = delivered_orders(Layers(spark, sf_small).stg.orders).limit(0)
    assert repeat_purchase_curve(orders).collect() == []
