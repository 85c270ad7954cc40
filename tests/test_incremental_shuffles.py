"""Kept tables shuffle order lines as totals, and stored rows only where a later merge can replace them."""

from __future__ import annotations

import datetime

import pytest

from boutique.plans import incremental
from boutique.sources import keyed
from boutique.sources.raw import RAW_SCHEMAS


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def raw(spark, table, *rows):
    return spark.createDataFrame(list(rows), RAW_SCHEMAS[table])


def test_financials_meet_their_orders_without_another_shuffle(spark, no_broadcasts):
    day = datetime.date(2024, 5, 1)
    orders = raw(spark, "shop_orders", (1, 7, None, day, "Delivered", "Card", 0.0, None))
    lines = raw(spark, "order_items", (1, 1, 5, 2, "Sold", 12.0, 2.0, 3.0), (2, 1, 5, 1, "Sold", 6.0, 1.0, 2.0))
    customers = raw(spark, "customers", (7, day, "SEO", "France", 30, "F"))
    mart = incremental.finance_mart_from_raw(orders, lines, customers)
    # Orders and lines by order, then what they give and the customers by customer.
    assert shuffles(mart) == 4
    assert [(row.order_id, row.order_revenue_ht_eur) for row in mart.collect()] == [("1", 25.0)]


def test_lifetime_values_group_the_facts_once(spark, no_broadcasts):
    day = datetime.date(2024, 5, 1)
    customers = raw(spark, "customers", (7, day, "SEO", "France", 30, "F"))
    # The order row is stored twice, and counts twice.
    facts = spark.createDataFrame([("1", "7", day, 25.0, 9.0)] * 2, "order_id string, customer_id string, order_date date, "
                                  "order_revenue_ht_eur double, order_net_margin_eur double")
    values = incremental._lifetime_rows(customers, facts)
    assert shuffles(values) == 2
    assert [(row.lifetime_orders_count, row.lifetime_value_ht_eur) for row in values.collect()] == [(2, 50.0)]


def test_rows_of_the_last_merge_are_not_compared(spark, no_broadcasts, tmp_path):
    path = str(tmp_path / "table")
    for value in (1, 2, 3):
        keyed.merge_keyed_table(path, spark.createDataFrame([("a", value), (f"only {value}", value)], "id string, value int"), ["id"])
    table = keyed.read_keyed_table(spark, path)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "LeftAnti" in plan
    assert sorted(map(tuple, table.collect())) == [("a", 3), ("only 1", 1), ("only 2", 2), ("only 3", 3)]
