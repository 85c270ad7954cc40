"""The latest visit before each order equals a plain search over all visits."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pytest

from boutique import jobs
from boutique.plans.layers import Layers

NO_TAGS = ("organic/direct", "none", "none")


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_last_click_equals_a_plain_search(spark, request, folder):
    raw_folder = request.getfixturevalue(folder)
    layers = Layers(spark, raw_folder)
    revenue = {row.order_id: row.order_revenue_ht_eur for row in layers.financials.collect()}
    visits = defaultdict(list)
    for row in layers.raw.web_sessions.collect():
        if row.session_id is not None and row.customer_id is not None:
            tags = [tag and tag.lower() for tag in (row.utm_source, row.utm_medium, row.utm_campaign)]
            # The greatest time and id first, then the least tags, missing ones last.
            rank = (-(row.date - datetime.datetime(1970, 1, 1)), -row.session_id, [(tag is None, (tag or "").encode()) for tag in tags])
            visits[row.customer_id].append((rank, row.date.date(), row.session_id, tags))
    expected = {}
    for order in layers.raw.orders.collect():
        if str(order.id) in revenue:
            before = [v for v in visits[order.customer_id] if order.order_date and v[1] <= order.order_date]
            _, day, session, tags = min(before, default=(None, None, None, [None] * 3))
            tags = tuple(tag if tag is not None else usual for tag, usual in zip(tags, NO_TAGS))
            expected[str(order.id)] = (order.order_date, session and str(session), day, *tags, revenue[str(order.id)])
    found = {row.order_id: tuple(row)[1:] for row in jobs.last_click_by_time(spark, raw_folder).collect()}
    assert found.keys() == expected.keys()
    for order_id, values in expected.items():
        assert found[order_id][:-1] == values[:-1]
        assert found[order_id][-1] == pytest.approx(values[-1])
