"""Attribution of orders to visits, against paths built visit by visit."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from boutique import jobs
from boutique.plans.layers import Layers

MONTH = timedelta(days=30)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, sf_small):
    return sf_small.replace("sf0.001", request.param)


def conversion(steps: Counter, removed: str | None = None) -> float:
    """Chance of converting from the start when steps to a removed source lead to loss."""
    states = sorted({source for source, _ in steps})
    totals = Counter()
    for (source, _), n in steps.items():
        totals[source] += n
    chain, won = np.eye(len(states)), np.zeros(len(states))
    for (source, target), n in steps.items():
        if target == "won":
            won[states.index(source)] += n / totals[source]
        elif target not in ("lost", removed):
            chain[states.index(source), states.index(target)] -= n / totals[source]
    return np.linalg.solve(chain, won)[states.index("<")]


def test_removal_effects_match_listed_paths(spark, folder):
    layers = Layers(spark, folder)
    visits = {(r.date, str(r.session_id), (r.utm_source or "organic/direct").lower(), r.customer_id)
              for r in layers.raw.web_sessions.collect() if r.session_id is not None}
    by_customer = defaultdict(list)
    for visit in visits:
        by_customer[visit[3]].append(visit)
    revenue = {r.order_id: r.order_revenue_ht_eur for r in layers.financials.collect()}
    orders = {(str(r.id), r.customer_id, r.order_date) for r in layers.raw.orders.collect()
              if r.status == "Delivered" and str(r.id) in revenue}
    paths, used = [], set()
    for _, customer, day in orders:
        own = [] if customer is None or day is None else [v for v in by_customer[customer] if day - MONTH <= v[0].date() <= day]
        used.update(own)
        paths.append(["<", *([v[2] for v in sorted(own, key=lambda v: v[:3])] or ["organic/direct"]), "won"])
    rest = defaultdict(list)
    for visit in visits - used:
        rest[("session", visit[1]) if visit[3] is None else visit[3]].append(visit)
    paths += [["<", *[v[2] for v in sorted(path, key=lambda v: v[:3])], "lost"] for path in rest.values()]
    steps = Counter(step for path in paths for step in zip(path, path[1:]))
    whole = conversion(steps)
    expected = {source: 1 - conversion(steps, source) / whole for source, _ in steps if source != "<"}

    found = {r.utm_source: r for r in jobs.markov_channel_attribution(spark, folder).collect()}
    assert {source: r.removal_effect for source, r in found.items()} == pytest.approx(expected, abs=1e-9)
    assert sum(r.attributed_orders for r in found.values()) == pytest.approx(len(orders))
    assert sum(r.attributed_revenue_ht_eur for r in found.values()) == pytest.approx(sum(revenue[order] or 0 for order, _, _ in orders))


def test_order_revenue_is_shared_by_the_visits_before_it(spark, folder):
    layers = Layers(spark, folder)
    touches = defaultdict(set)
    for r in layers.stg.web_sessions.collect():
        if r.session_id is not None and r.customer_id is not None:
            touches[r.customer_id].add((r.session_id, r.session_date, r.utm_source, r.utm_medium, r.utm_campaign))
    revenue = {r.order_id: r.order_revenue_ht_eur for r in layers.financials.collect()}
    expected = Counter()
    for order, customer, day in {(r.order_id, r.customer_id, r.order_date) for r in layers.stg.orders.collect()}:
        if order in revenue:
            own = [t for t in touches.get(customer, ()) if day and t[1] and day - MONTH <= t[1] <= day]
            for touch in own or [(None, None, None, None, None)]:
                tags = tuple(tag or default for tag, default in zip(touch[2:], ("organic/direct", "none", "none")))
                expected[(order, *touch[:2], *tags, round(1 / max(len(own), 1), 9))] += 1
    found = jobs.multi_touch_attribution(spark, folder).collect()
    assert Counter((*r[:6], round(r.weight, 9)) for r in found) == expected
    assert sum(r.credited_revenue_ht_eur or 0 for r in found) == pytest.approx(sum(revenue[o] or 0 for o in {r.order_id for r in found}))
