"""The warehouse models on a small made-up shop, against rows worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from boutique import jobs
from boutique.plans import incremental
from boutique.sources.keyed import read_keyed_table
from boutique.sources.raw import RAW_SCHEMAS, RawTables


def day(month: int, number: int) -> datetime.date:
    return datetime.date(2024, month, number)


VISIT = datetime.datetime(2024, 2, 10, 9, 0)
SHOP = {
    "customers": [(1, day(1, 5), "google_ads", "France", 30, "F"), (2, day(1, 20), "email", "Suisse", 40, "M")],
    "products": [(7, "Mug", "Kitchen", 3.0, 12.0), (8, "Lamp", "Home", 10.0, 36.0)],
    "shop_orders": [
        (10, 1, 500, day(2, 10), "Delivered", "card", 5.0, "WELCOME10"),
        (11, 1, None, day(3, 1), "Delivered", "card", 0.0, None),
        (12, 2, None, day(3, 2), "Cancelled", "card", 0.0, None),
    ],
    "order_items": [
        (100, 10, 7, 2, "Delivered", 12.0, 2.0, 3.0),
        (101, 10, 8, 1, "Cancelled", 36.0, 6.0, 10.0),
        (102, 11, 8, 1, "Delivered", 36.0, 6.0, 10.0),
        (103, 12, 7, 1, "Delivered", 12.0, 1.0, 3.0),
    ],
    "web_sessions": [(500, 1, VISIT, "Google_Ads", "CPC", "Spring", "mobile", 4)],
    "marketing_performance": [(day(2, 10), "Google Ads", 20.0, 100, 10)],
    "email_engagement": [(900, 1, VISIT, "promo", "sent")],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("shop"))
    for table, rows in SHOP.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[table]).write.parquet(f"{folder}/{table}.parquet")
    return folder


def rows(df, key: str, *columns: str) -> dict:
    return {r[key]: tuple(r[c] for c in columns) for r in df.collect()}


def test_order_lines_and_order_financials(spark, shop):
    # 2 mugs at 12.00, of which 2.00 is tax, bought for 3.00 each: 24 paid, 20 net, 6 cost, 14 margin.
    lines = rows(jobs.int_order_items_enriched(spark, shop), "item_id", "total_ttc_eur", "total_ht_eur", "total_cost_eur", "net_margin_eur")
    assert {int(key): value for key, value in lines.items()} == {
        100: (24, 20, 6, 14), 101: (36, 30, 10, 20), 102: (36, 30, 10, 20), 103: (12, 11, 3, 8),
    }
    # The cancelled lamp of order 10 doesn't count.
    orders = rows(jobs.int_orders_financial_aggregated(spark, shop), "order_id", "total_items_ordered", "order_revenue_ht_eur", "order_net_margin_eur")
    assert orders == {"10": (1, 20, 14), "11": (1, 30, 20), "12": (1, 11, 8)}


def test_marts(spark, shop):
    finance = rows(jobs.mart_finance_dashboard(spark, shop), "order_id", "order_status", "country", "order_revenue_ht_eur")
    assert finance == {"10": ("Delivered", "France", 20), "11": ("Delivered", "France", 30), "12": ("Cancelled", "Suisse", 11)}
    visits = rows(jobs.mart_marketing_attribution(spark, shop), "order_id", "utm_source", "discount_code", "order_revenue_ht_eur")
    assert visits["10"] == ("google_ads", "WELCOME10", 20)
    assert visits["11"][0] == visits["12"][0] == "organic/direct" and visits["11"][1] == "NO_CODE"
    # Both delivered orders of customer 1, 20 days apart; customer 2 only cancelled.
    columns = ("cohorte_mois", "lifetime_orders_count", "lifetime_value_ht_eur", "lifetime_margin_eur", "customer_active_duration_days")
    value = rows(jobs.mart_customer_lifetime_value(spark, shop), "customer_id", *columns)
    assert value["1"] == (day(1, 1), 2, 50, 34, 20) and value["2"][:4] == (day(1, 1), 0, 0, 0)


def test_a_late_line_joins_the_stored_order(spark, shop, tmp_path):
    raw, path = RawTables(spark, shop), str(tmp_path / "mart")
    late = raw.order_items.where("item_id = 102")
    incremental.store_finance_mart(path, raw.orders, raw.order_items.where("item_id <> 102"), raw.customers)
    nothing = raw.orders.limit(0)
    for _ in range(2):
        incremental.merge_finance_mart(path, nothing, late, raw.orders, raw.order_items, raw.customers)
    merged = read_keyed_table(spark, path)
    whole = incremental.finance_mart_from_raw(raw.orders, raw.order_items, raw.customers)
    assert sorted(map(str, merged.select(whole.columns).collect())) == sorted(map(str, whole.collect()))


def test_marts_read_the_stored_order_financials(spark, shop, tmp_path):
    from boutique.plans.layers import Layers

    layers = Layers(spark, shop)
    layers.financials.write.parquet(str(tmp_path / "financials"))
    layers.override("int_orders_financial_aggregated", spark.read.parquet(str(tmp_path / "financials")))
    for mart in (layers.finance_mart, layers.attribution_mart, layers.lifetime_value_mart):
        assert not any("order_items" in file for file in mart.inputFiles())


def test_long_retention_matrix_has_every_cell(spark):
    from boutique.operators.cohorts import cohort_retention, cohort_retention_matrix_long

    cells = [(day(1, 1), 0, 4), (day(1, 1), 2, 1), (day(2, 1), 0, 2), (day(3, 1), 2, 5)]
    activity = spark.createDataFrame(cells, "cohort_month date, month_index int, active_customers long")
    found = {(r.cohort_month.month, r.month_index): r.retention for r in cohort_retention_matrix_long(cohort_retention(activity)).collect()}
    assert found == {(1, 0): 1, (1, 2): 0.25, (2, 0): 1, (2, 2): None, (3, 0): None, (3, 2): None}


def test_expected_tax_follows_the_country(spark):
    from boutique.operators.finance import vat_by_country

    lines = spark.createDataFrame([("1", "1", 11.70, 1.70, 1), ("2", "2", 11.70, 1.70, 1)],
                                  "item_id string, order_id string, unit_price_paid_ttc_eur double, unit_tax_amount_eur double, quantity int")
    orders = spark.createDataFrame([("1", "1", day(1, 1)), ("2", "2", day(1, 1))], "order_id string, customer_id string, order_date date")
    customers = spark.createDataFrame([("1", "Luxembourg"), ("2", "luxembourg")], "customer_id string, country string")
    found = rows(vat_by_country(lines, orders, customers), "item_id", "vat_rate", "expected_unit_tax_eur", "tax_gap_eur")
    assert found == {"1": (0.17, 1.7, 0), "2": (None, None, None)}
