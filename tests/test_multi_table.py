"""Analyses over several tables against slow, plain pandas versions of them."""

from __future__ import annotations

import datetime

import pandas as pd
import pytest

from boutique import jobs
from boutique.plans.layers import Layers


def same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str]) -> None:
    columns = keys + [c for c in expected.columns if c not in keys]
    frames = [f[columns].sort_values(keys).reset_index(drop=True) for f in (actual, expected)]
    for frame in frames:
        for key in keys:
            frame[key] = frame[key].map(lambda v: None if pd.isna(v) else str(v))
    pd.testing.assert_frame_equal(*frames, check_dtype=False, rtol=1e-6)


def test_order_lift_counts_an_order_once_per_email_window(spark, odd):
    layers = Layers(spark, odd)
    events = layers.stg.emails.toPandas()
    sent = events[(events.email_event == "sent") & events.customer_id.notna()]
    mails = sent.groupby(["email_id", "email_type", "customer_id"], dropna=False).email_date.min().reset_index()
    orders = layers.stg.orders.where("order_status = 'Delivered'").select("order_id", "customer_id", "order_date").toPandas()
    orders = orders.drop_duplicates().merge(layers.financials.toPandas(), on="order_id")
    pairs = mails.merge(orders.dropna(subset=["customer_id", "order_date"]), on="customer_id")
    gap = (pd.to_datetime(pairs.order_date) - pd.to_datetime(pairs.email_date)).dt.days
    expected = mails.groupby("email_type", dropna=False).size().rename("emails").to_frame()
    for side, inside in {"before": gap.between(-7, -1), "after": gap.between(0, 6)}.items():
        found = pairs[inside].groupby("email_type", dropna=False)
        expected[f"orders_{side}"] = found.size()
        expected[f"revenue_{side}_ht_eur"] = found.order_revenue_ht_eur.sum()
    actual = jobs.email_order_lift(spark, odd).toPandas().drop(columns="order_lift")
    same_rows(actual, expected.fillna(0).reset_index(), ["email_type"])


def test_campaign_revenue_adds_up_to_the_channel(spark, odd):
    campaigns = jobs.roas_by_campaign(spark, odd).toPandas()
    assert not campaigns.duplicated(["utm_source", "utm_campaign"]).any()
    per_source = campaigns.groupby("utm_source").attributed_revenue_ht_eur.sum()
    channels = jobs.roas_by_channel(spark, odd).toPandas().set_index("utm_source").attributed_revenue_ht_eur
    for source, revenue in channels.items():
        assert per_source.get(source, 0) == pytest.approx(revenue)
    spend = Layers(spark, odd).raw["campaign_spend"].toPandas().ad_spend.sum()
    assert campaigns.ad_spend_eur.sum() == pytest.approx(spend)


def test_restated_revenue_counts_each_order_and_line_once(spark, odd):
    raw = Layers(spark, odd).raw
    customers, orders, lines = raw.customers.toPandas(), raw.orders.toPandas(), raw.order_items.toPandas()
    customers["country"] = customers.country.str.strip(" ").str.lower().replace("belgië", "belgique")
    named = customers.groupby("id").country.agg(lambda c: c.dropna().iloc[0] if c.nunique() == 1 else None)
    orders = orders.drop_duplicates("id")
    lines = lines.drop_duplicates("item_id")
    lines = lines[lines.item_status.notna() & (lines.item_status.str.strip(" ").str.lower() != "cancelled")]
    lines["net"] = (lines.unit_price_paid_ttc - lines.unit_tax_amount) * lines.quantity
    value = lines.groupby("order_id").net.sum()
    mart = orders[orders.id.isin(value.index) & orders.customer_id.isin(named.index)]
    mart = mart.assign(country=mart.customer_id.map(named), net=mart.id.map(value),
                       order_month=mart.order_date.map(lambda d: None if pd.isna(d) else d.replace(day=1)))
    keys = ["order_month", "country"]
    expected = mart.groupby(keys, dropna=False).agg(
        restated_orders=("id", "size"), restated_revenue_ht_eur=("net", "sum")).reset_index()
    actual = jobs.clean_revenue_restatement(spark, odd).toPandas()
    reported = jobs.mart_finance_dashboard(spark, odd)
    assert actual.reported_orders.sum() == reported.count()
    same_rows(actual[actual.restated_orders > 0].drop(columns=["reported_orders", "reported_revenue_ht_eur"]),
              expected, keys)
