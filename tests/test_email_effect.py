"""Comparison customers are eligible, as near as a plain search finds them, and similar on average."""

from __future__ import annotations

import datetime
import os

import pandas as pd
import pytest

from boutique import jobs
from boutique.plans.layers import Layers

START = datetime.date(2024, 1, 1)


class Histories:
    """Plain look-ups of each customer's signup, e-mails and delivered orders, as day numbers."""

    def __init__(self, spark, folder):
        layers = Layers(spark, folder)
        day = lambda dates: (pd.to_datetime(dates) - pd.Timestamp(START)).dt.days
        customers = layers.raw.customers.toPandas()
        self.signup = day(customers.signup_date).groupby(customers.id).min().dropna()
        events = layers.raw.email_engagement.toPandas()
        events = events[(events.event == "sent") & events.customer_id.notna()]
        events["day"] = day(events.date.dt.normalize())
        self.mails = events.groupby(["email_id", "email_type", "customer_id"]).day.min()
        self.mailed = events.groupby("customer_id").day.agg(list).to_dict()
        orders = layers.raw.orders.toPandas()
        orders = orders[(orders.status == "Delivered") & orders.customer_id.notna() & orders.order_date.notna()].drop_duplicates("id")
        self.orders = day(orders.order_date).groupby(orders.customer_id).agg(list).to_dict()

    def bought(self, customer, first, last):
        return sum(first <= d <= last for d in self.orders.get(customer, []))

    def free(self, customer, day):
        return self.signup[customer] <= day and not any(day - 7 <= d <= day + 6 for d in self.mailed.get(customer, []))

    def history(self, customer, day):
        return self.bought(customer, -10**6, day - 1), self.bought(customer, day - 30, day - 1), self.signup.get(customer)


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_comparison_customers_are_free_and_near(spark, request, folder):
    raw_folder = request.getfixturevalue(folder)
    plain = Histories(spark, raw_folder)
    found = jobs.email_effect_matched(spark, raw_folder).toPandas()
    assert len(found) == len(plain.mails) > 0
    for number, row in enumerate(found.itertuples()):
        customer, day = int(row.customer_id), (row.sent_date - START).days
        assert plain.mails[int(row.email_id), row.email_type, customer] == day
        assert row.orders_after == plain.bought(customer, day, day + 6)
        if row.comparison_customer_id is None:
            assert not any(plain.free(other, day) for other in plain.signup.index)
            continue
        other = int(row.comparison_customer_id)
        assert other != customer and plain.free(other, day)
        assert row.comparison_orders_after == plain.bought(other, day, day + 6)
        if number % 20 == 0:
            orders, recent, signup = plain.history(customer, day)
            signup = day if signup is None or signup > day else signup
            keys = sorted(plain.history(c, day) for c in plain.signup.index if plain.free(c, day))
            below = [k for k in keys if k <= (orders, recent, signup)][-1:]
            above = [k for k in keys if k >= (orders, recent, signup)][:1]
            gap = lambda k: (abs(k[0] - orders), abs(k[1] - recent), abs(k[2] - signup))
            assert gap(plain.history(other, day)) == min(map(gap, below + above))


def test_recipients_and_comparison_customers_have_alike_histories(spark, sf_small):
    raw_folder = os.path.join(os.path.dirname(sf_small), "sf0.01")
    plain = Histories(spark, raw_folder)
    found = jobs.email_effect_matched(spark, raw_folder).toPandas()
    for email_type, rows in found.groupby("email_type"):
        if len(rows) < 1000:
            continue
        days = [(day - START).days for day in rows.sent_date]
        own, other = (pd.DataFrame([plain.history(int(c), day) for c, day in zip(rows[column], days)], columns=["orders", "recent", "signup"])
                      for column in ("customer_id", "comparison_customer_id"))
        gaps = ((own.mean() - other.mean()) / own.std()).abs()
        # Those who get a welcome have only just signed up, so nobody else is as new.
        assert (gaps.drop("signup") if email_type == "welcome" else gaps).max() < 0.1, email_type
