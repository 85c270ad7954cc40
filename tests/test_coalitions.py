"""Shapley credits equal the mean over all orders in which a path's channels can join."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import pytest

from boutique import jobs
from boutique.operators.coalitions import shapley_credits
from boutique.plans.layers import Layers


def plain_credits(paths):
    """``paths``: (set of channels, revenue) for each path."""
    revenue, n = Counter(), Counter()
    for channels, value in paths:
        revenue[channels] += value
        n[channels] += 1
    credits = defaultdict(float)
    for channels in n:
        orders = list(permutations(channels))
        for order in orders:
            for i, channel in enumerate(order):
                before, after = frozenset(order[:i]), frozenset(order[: i + 1])
                rise = sum(sign * revenue[s] / n[s] for sign, s in ((1, after), (-1, before)) if n[s])
                credits[channel] += n[channels] * rise / len(orders)
    return credits


def test_sets_with_and_without_revenue(spark):
    sets = [("a", 10, 50.0), ("b", 4, 0.0), ("ab", 5, 100.0), ("abc", 3, 9.0), ("cd", 2, 7.0), ("abcde", 1, 12.0), ("e", 7, -3.0)]
    table = spark.createDataFrame([(list(c), n, r) for c, n, r in sets], "channels array<string>, paths long, revenue double")
    found = {row.utm_source: row.credit for row in shapley_credits(table).collect()}
    expected = plain_credits([(frozenset(c), r / n) for c, n, r in sets for _ in range(n)])
    assert found == pytest.approx(expected)
    assert sum(found.values()) == pytest.approx(sum(r for _, _, r in sets))


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_attribution_equals_listed_paths(spark, request, folder):
    raw_folder = request.getfixturevalue(folder)
    layers = Layers(spark, raw_folder)
    visits = defaultdict(set)
    for row in layers.raw.web_sessions.collect():
        if row.session_id is not None:
            path = ("session", row.session_id) if row.customer_id is None else row.customer_id
            visits[path].add((row.date.date(), (row.utm_source or "organic/direct").lower()))
    revenue = {row.order_id: row.order_revenue_ht_eur or 0.0 for row in layers.financials.collect()}
    orders = {(str(row.id), row.customer_id, row.order_date) for row in layers.raw.orders.collect()
              if row.status == "Delivered" and str(row.id) in revenue}
    paths, used, direct = [], defaultdict(set), 0.0
    for order_id, customer, day in orders:
        own = {v for v in visits.get(customer, ()) if day and day - timedelta(30) <= v[0] <= day}
        used[customer] |= own
        if own:
            paths.append((frozenset(channel for _, channel in own), revenue[order_id]))
        else:
            direct += revenue[order_id]
    paths += [(frozenset(channel for _, channel in rest), 0.0) for path, all_ in visits.items() if (rest := all_ - used[path])]
    expected = plain_credits(paths)
    expected["organic/direct"] += direct
    counts = Counter(channel for channels, _ in paths for channel in channels)
    found = {row.utm_source: row for row in jobs.shapley_channel_attribution(spark, raw_folder).collect()}
    assert {source: row.attributed_revenue_ht_eur for source, row in found.items()} == pytest.approx(expected, rel=1e-6, abs=1e-6)
    assert {source: row.paths for source, row in found.items() if row.paths} == counts
    assert sum(row.attributed_revenue_ht_eur for row in found.values()) == pytest.approx(sum(revenue[o[0]] for o in orders))
