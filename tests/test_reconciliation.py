"""The way from order lines to each mart's revenue, against a plain version that joins row by row."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from boutique import jobs
from boutique.operators.reconciliation import LEFT_OUT, MART_REVENUE, ReconciliationError, revenue_reconciliation
from boutique.operators.staging import stg_customers, stg_web_sessions
from boutique.plans.layers import Layers

REASONS = ["all_lines", *LEFT_OUT, "counted_again", "mart_total"]


def plain_version(layers: Layers) -> dict:
    customers = Counter(row.id for row in layers.raw.customers.collect())
    visits = Counter(row.session_id for row in layers.raw.web_sessions.collect() if row.session_id is not None)
    orders = defaultdict(list)
    for row in layers.raw.orders.collect():
        orders[row.id].append(row)
    copies, lines = Counter(), {}
    for row in layers.enriched_by_stored_ids.collect():
        copies[row.item_id] += 1
        lines[row.item_id] = row
    result = {(mart, reason): [0, 0.0] for mart in MART_REVENUE for reason in REASONS}

    def add(mart, reason, amount):
        result[mart, reason][0] += 1
        result[mart, reason][1] += amount

    for item, line in lines.items():
        worth, own = line.total_ht_eur or 0.0, orders[line.order_id]
        delivered = [o for o in own if o.status == "Delivered"]
        rows = {"mart_finance_dashboard": sum(customers[o.customer_id] for o in own),
                "mart_marketing_attribution": sum(max(1, visits[o.session_id]) for o in own),
                "mart_customer_lifetime_value": sum(customers[o.customer_id] for o in delivered)}
        for mart, count in rows.items():
            add(mart, "all_lines", worth)
            count *= copies[item]
            if line.item_status in (None, "Cancelled"):
                add(mart, "cancelled", -worth)
            elif not own:
                add(mart, "unknown_order", -worth)
            elif "lifetime" in mart and not delivered:
                add(mart, "not_delivered", -worth)
            elif not count:
                add(mart, "unknown_customer", -worth)
            else:
                add(mart, "mart_total", worth * count)
                if count > 1:
                    add(mart, "counted_again", worth * (count - 1))
    return result


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_equals_the_plain_version(spark, request, folder):
    raw_folder = request.getfixturevalue(folder)
    expected = plain_version(Layers(spark, raw_folder))
    found = {(row.mart, row.reason): [row.lines, row.amount_ht_eur] for row in jobs.revenue_reconciliation(spark, raw_folder).collect()}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=1e-4), key
    assert found["mart_finance_dashboard", "counted_again"][0] > 0


def inputs(layers: Layers) -> list:
    return [layers.enriched_by_stored_ids, layers.orders_by_stored_ids, stg_customers(layers.raw.customers, ids_as_strings=False),
            stg_web_sessions(layers.raw.web_sessions, ids_as_strings=False)]


def test_an_outdated_mart_is_named(spark, sf_small):
    layers = Layers(spark, sf_small)
    marts = {mart: layers.model(mart) for mart in MART_REVENUE}
    marts["mart_marketing_attribution"] = marts["mart_marketing_attribution"].where("order_id % 10 != 0")
    with pytest.raises(ReconciliationError, match="mart_marketing_attribution"):
        revenue_reconciliation(*inputs(layers), marts)


def test_empty_tables_give_zeros(spark, sf_small):
    layers = Layers(spark, sf_small)
    none = [df.where("false") for df in inputs(layers)]
    rows = revenue_reconciliation(*none, {mart: layers.model(mart).where("false") for mart in MART_REVENUE}).collect()
    assert [(row.mart, row.reason, row.lines, row.amount_ht_eur) for row in rows] == [(mart, reason, 0, 0.0) for mart in MART_REVENUE for reason in REASONS]


def test_large_inputs_are_not_sorted_before_the_shuffle(spark, capsys):
    from boutique.operators.reconciliation import lines_per_mart

    lines = spark.range(9).selectExpr("string(id) AS item_id", "string(id) AS order_id", "'Delivered' AS item_status", "1.0D AS total_ht_eur")
    uses = spark.range(9).selectExpr("string(id) AS order_id", "1L AS mart_finance_dashboard", "1L AS mart_marketing_attribution",
                                     "1L AS mart_customer_lifetime_value", "true AS delivered")
    lines_per_mart(lines, uses).explain()
    merged, read = capsys.readouterr().out.split("hashpartitioning(item_id", 1)
    assert "Aggregate(key=[item_id" in merged and "Aggregate(key=[item_id" not in read
