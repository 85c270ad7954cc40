"""Analyses over tables with missing values and repeated rows, against plain pandas versions of them."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
import pytest

from boutique import jobs
from boutique.functions.columns import percent_label
from boutique.plans.layers import Layers
from boutique.sources.raw import RAW_TABLES

DAY = datetime.timedelta(1)
PLAIN = {}


def plain(version):
    PLAIN[version.__name__] = version
    return version


def month(days: pd.Series) -> pd.Series:
    return days.map(lambda day: None if pd.isna(day) else day.replace(day=1))



def ratio(over: pd.Series, under: pd.Series) -> pd.Series:
    return (over.astype(float) / under.astype(float)).where((under != 0) & under.notna())


class Tables:
    """The staged tables as pandas frames, and what several analyses build on."""

    def __init__(self, spark, folder):
        layers = Layers(spark, folder)
        stg = layers.stg
        self.raw = {name: layers.raw[name].toPandas() for name in RAW_TABLES}
        self.customers, self.orders, self.products = (df.toPandas() for df in (stg.customers, stg.orders, stg.products))
        self.sessions, self.spend, self.emails = (df.toPandas() for df in (stg.web_sessions, stg.marketing, stg.emails))
        lines = stg.order_items.toPandas()
        price, tax, cost = lines.unit_price_paid_ttc_eur, lines.unit_tax_amount_eur, lines.unit_cost_eur
        self.lines = lines.assign(ttc=price * lines.quantity, ht=(price - tax) * lines.quantity, cost=cost * lines.quantity,
                                  margin=(price - tax - cost) * lines.quantity)
        self.kept = self.lines[self.lines.item_status.notna() & (self.lines.item_status != "Cancelled")]
        self.value = self.kept.groupby("order_id")[["ht", "margin"]].sum(min_count=1).reset_index()
        sold = self.orders[self.orders.order_status == "Delivered"]
        self.delivered = sold.dropna(subset=["customer_id", "order_date"]).drop_duplicates("order_id")
        base = sold.dropna(subset=["customer_id"]).merge(self.lines.groupby("order_id").ht.sum().rename("total_ht_eur").reset_index(), on="order_id")
        base = base.merge(self.customers[["customer_id", "signup_date"]], on="customer_id")
        base["cohort_month"], base["order_month"] = month(base.signup_date), month(base.order_date)
        base["month_index"] = [None if pd.isna(a) or pd.isna(b) else 12 * (b.year - a.year) + b.month - a.month
                               for a, b in zip(base.cohort_month, base.order_month)]
        self.base = base
        marts = self.orders.merge(self.sessions.dropna(subset=["session_id"]).drop(columns="customer_id"), on="session_id", how="left", indicator=True)
        self.attribution = marts.merge(self.value, on="order_id").fillna(
            {"utm_source": "organic/direct", "utm_medium": "none", "utm_campaign": "none"})
        self.signups = self.customers.assign(cohort_month=month(self.customers.signup_date)).groupby("cohort_month").customer_id.nunique()


@plain
def delivered_order_base(t):
    return t.base


@plain
def cohort_activity(t):
    return t.base.groupby(["cohort_month", "month_index"]).customer_id.nunique().rename("active_customers").reset_index()


@plain
def cohort_retention_by_signups(t):
    cells = cohort_activity(t)
    cells["signups"] = cells.cohort_month.map(t.signups)
    return cells.assign(retention=cells.active_customers / cells.signups)


@plain
def cohort_cumulative_ltv(t):
    last, rows = t.base.order_month.dropna().max(), []
    for cohort, signups in t.signups.items():
        months = 12 * (last.year - cohort.year) + last.month - cohort.month
        own = t.base[t.base.cohort_month == cohort]
        for index in range(min(24, months) + 1):
            value = own[own.month_index.between(0, index)].total_ht_eur.sum()
            rows.append((cohort, index, signups, value, value / signups))
    return pd.DataFrame(rows, columns=["cohort_month", "month_index", "signups", "cumulative_value_ht_eur", "avg_ltv_per_customer"])


@plain
def rfm_metrics(t):
    dated = t.base[t.base.order_date.notna()]
    snapshot = dated.order_date.max() + DAY
    found = t.base.groupby("customer_id").agg(Frequency=("order_id", "nunique"), Monetary=("total_ht_eur", "sum"))
    found["Recency"] = dated.groupby("customer_id").order_date.max().map(lambda day: (snapshot - day).days)
    return found.dropna(subset=["Recency"]).reset_index()


def daily(t):
    revenue = t.base.dropna(subset=["order_date"]).groupby("order_date").total_ht_eur.sum()
    return revenue, t.spend.groupby("date").ad_spend_eur.sum()


@plain
def daily_spend_revenue(t):
    revenue, spend = daily(t)
    both = pd.concat([revenue.rename("revenue_ht"), spend], axis=1, join="inner").sort_index()
    both["revenue_lag_1"], both["revenue_lag_2"] = both.revenue_ht.shift(-1), both.revenue_ht.shift(-2)
    return both.dropna().rename_axis("date").reset_index()


@plain
def lagged_correlation(t):
    both = daily_spend_revenue(t)
    columns = ["revenue_ht", "revenue_lag_1", "revenue_lag_2"]
    return pd.DataFrame([(lag, len(both), np.corrcoef(both.ad_spend_eur, both[c])[0, 1]) for lag, c in enumerate(columns)],
                        columns=["lag", "n", "r"])


@plain
def lagged_correlation_calendar(t):
    revenue, spend = daily(t)
    every_day = {revenue.index.min() + i * DAY: 0.0 for i in range((revenue.index.max() - revenue.index.min()).days + 1)}
    every_day |= revenue.to_dict()
    rows = []
    for lag in range(3):
        pairs = np.array([(value, every_day[day + lag * DAY]) for day, value in spend.items() if day + lag * DAY in every_day])
        rows.append((lag, len(pairs), np.corrcoef(pairs.T)[0, 1]))
    return pd.DataFrame(rows, columns=["lag", "n", "r"])


@plain
def finance_kpis(t):
    mart = t.orders.merge(t.value, on="order_id").merge(t.customers.dropna(subset=["customer_id"]), on="customer_id")
    found = mart.assign(order_month=month(mart.order_date)).groupby(["order_month", "country"], dropna=False).agg(
        orders=("order_id", "size"), net_revenue_ht_eur=("ht", "sum"), net_margin_eur=("margin", "sum")).reset_index()
    return found.assign(margin_rate=ratio(found.net_margin_eur, found.net_revenue_ht_eur))


@plain
def failure_rate_by_country(t, keys=("country",)):
    rows = t.orders.dropna(subset=["customer_id"]).merge(t.customers, on="customer_id")
    rows = rows.assign(order_month=month(rows.order_date), failed=rows.order_status.isin(["Cancelled", "Returned"]))
    found = rows.groupby(list(keys), dropna=False).agg(orders=("failed", "size"), failed_orders=("failed", "sum")).reset_index()
    return found.assign(failure_rate=found.failed_orders / found.orders)


@plain
def failure_rate_by_country_month(t):
    return failure_rate_by_country(t, ("country", "order_month"))


@plain
def discount_code_performance(t):
    found = t.orders.merge(t.value, on="order_id").groupby("discount_code").agg(
        orders=("order_id", "size"), revenue_ht_eur=("ht", "sum"), net_margin_eur=("margin", "sum")).reset_index()
    return found.assign(avg_order_value_ht_eur=found.revenue_ht_eur / found.orders)


@plain
def order_status_mix_monthly(t):
    rows = t.orders.assign(order_month=month(t.orders.order_date))
    found = rows.groupby(["order_month", "order_status"], dropna=False).agg(
        orders=("order_id", "size"), shipping_fees_eur=("shipping_fees_eur", "sum")).reset_index()
    return found.assign(share_of_month=found.orders / found.groupby("order_month", dropna=False).orders.transform("sum"))


@plain
def roas_by_channel(t):
    names = {"facebook ads": "facebook_ads", "google ads": "google_ads", "tiktok ads": "tiktok_ads", "bing ads": "bing"}
    spend = t.spend.groupby(t.spend.channel.str.strip().str.lower().replace(names)).ad_spend_eur.sum(min_count=1)
    found = pd.concat([t.attribution.groupby("utm_source").ht.sum().rename("attributed_revenue_ht_eur"), spend], axis=1)
    found = found.fillna({"attributed_revenue_ht_eur": 0.0}).rename_axis("utm_source").reset_index()
    return found.assign(roas=ratio(found.attributed_revenue_ht_eur, found.ad_spend_eur))


@plain
def campaign_performance(t):
    keys = ["utm_source", "utm_medium", "utm_campaign"]
    visits = t.sessions.fillna(dict(zip(keys, ["organic/direct", "none", "none"]))).groupby(keys).size().rename("sessions")
    orders = t.attribution.groupby(keys).agg(orders=("order_id", "nunique"), revenue_ht_eur=("ht", "sum"))
    found = pd.concat([visits, orders], axis=1).fillna(0).rename_axis(keys).reset_index()
    return found.assign(orders_per_session=ratio(found.orders, found.sessions))


@plain
def device_conversion(t):
    named = t.sessions.session_id.where(t.sessions.session_id.isin(t.orders.session_id.dropna()))
    found = t.sessions.assign(named=named).groupby("device", dropna=False).agg(
        sessions=("device", "size"), distinct_sessions=("session_id", "nunique"), converting_sessions=("named", "nunique"))
    matched = t.attribution[t.attribution._merge == "both"].groupby("device", dropna=False).ht.sum()
    found["attributed_revenue_ht_eur"] = matched.reindex(found.index).fillna(0.0)
    return found.assign(conversion_rate=ratio(found.converting_sessions, found.distinct_sessions)).reset_index()


@plain
def ad_channel_efficiency_monthly(t):
    rows = t.spend.assign(channel=t.spend.channel.str.strip().str.lower(), month=month(t.spend.date))
    found = rows.groupby(["channel", "month"])[["ad_spend_eur", "impressions", "clicks"]].sum().reset_index()
    return found.assign(ctr=ratio(found.clicks, found.impressions), cpc=ratio(found.ad_spend_eur, found.clicks),
                        cpm=ratio(1000 * found.ad_spend_eur, found.impressions))


@plain
def customer_acquisition_cost(t):
    def tidy(names):
        return names.str.strip().str.lower().str.replace(" ", "_")

    new = t.customers.assign(channel=tidy(t.customers.acquisition_channel), month=month(t.customers.signup_date))
    spend = t.spend.assign(channel=tidy(t.spend.channel), month=month(t.spend.date))
    keys = ["channel", "month"]
    found = pd.concat([new.groupby(keys).customer_id.nunique().rename("new_customers"),
                       spend.groupby(keys).ad_spend_eur.sum(min_count=1)], axis=1)
    found = found.fillna({"new_customers": 0}).rename_axis(keys).reset_index()
    return found.assign(cac_eur=ratio(found.ad_spend_eur, found.new_customers))


@plain
def email_engagement_rates(t):
    keys, events = ["email_id", "email_type"], ["sent", "bounced", "opened", "clicked", "unsubscribed"]
    mails = t.emails.groupby(keys, dropna=False).email_date.min().rename("month").to_frame()
    for event in events:
        mails[event] = t.emails[t.emails.email_event == event].groupby(keys, dropna=False).size()
    found = mails.assign(month=month(mails.month), **{event: mails[event].notna() for event in events})
    found = found.groupby(["email_type", "month"])[events].sum().reset_index()
    return found.assign(open_rate=ratio(found.opened, found.sent), click_rate=ratio(found.clicked, found.sent))


@plain
def tracking_anomalies(t):
    rows = t.sessions
    tests = {"null_session_id": rows.session_id.isna(), "null_session_date": rows.session_date.isna(),
             "repeated_session_id": rows.session_id.notna() & rows.duplicated("session_id", keep=False), "pages_below_one": rows.pages_viewed < 1}
    reasons = [",".join(name for name, found in tests.items() if found.iloc[i]) for i in range(len(rows))]
    return rows.assign(reason=reasons)[lambda df: df.reason != ""]


@plain
def time_to_first_purchase(t):
    first = t.delivered.groupby("customer_id").order_date.min().rename("first_order_date")
    signup = t.customers.groupby("customer_id").signup_date.agg(lambda days: min(days.dropna(), default=None))
    found = pd.concat([signup, first], axis=1, join="inner").reset_index()
    return found.assign(days_to_first_order=[None if pd.isna(a) else (b - a).days for a, b in zip(found.signup_date, found.first_order_date)])


@plain
def inter_order_gaps(t):
    rows = t.delivered.sort_values(["customer_id", "order_date", "order_id"])[["customer_id", "order_id", "order_date"]]
    own = rows.groupby("customer_id")
    rows = rows.assign(order_number=own.cumcount() + 1, previous_order_date=own.order_date.shift())
    return rows.assign(days_since_previous=[None if pd.isna(a) else (b - a).days for a, b in zip(rows.previous_order_date, rows.order_date)])


@plain
def monthly_active_customers(t):
    rows = t.delivered.assign(month=month(t.delivered.order_date))
    rows["new"] = rows.customer_id.where(rows.month == rows.groupby("customer_id").month.transform("min"))
    found = rows.groupby("month").agg(active_customers=("customer_id", "nunique"), new_customers=("new", "nunique")).reset_index()
    return found.assign(returning_customers=found.active_customers - found.new_customers)


@plain
def new_vs_returning_revenue(t):
    rows = t.delivered.merge(t.value, on="order_id").sort_values(["order_date", "order_id"])
    first = ~rows.duplicated("customer_id")
    rows = rows.assign(month=month(rows.order_date), first_orders=first, repeat_orders=~first,
                       first_order_revenue_ht_eur=rows.ht.where(first), repeat_order_revenue_ht_eur=rows.ht.where(~first))
    return rows.groupby("month")[["first_orders", "repeat_orders", "first_order_revenue_ht_eur", "repeat_order_revenue_ht_eur"]].sum().reset_index()


@plain
def repeat_purchase_rate_by_cohort(t):
    orders = t.delivered.customer_id.value_counts()
    rows = t.customers.assign(cohort_month=month(t.customers.signup_date)).dropna(subset=["cohort_month"])
    rows = rows.drop_duplicates(["cohort_month", "customer_id"])
    n = rows.customer_id.map(orders).fillna(0)
    found = rows.assign(buyers=n > 0, repeat_buyers=n > 1).groupby("cohort_month").agg(
        customers=("customer_id", "size"), buyers=("buyers", "sum"), repeat_buyers=("repeat_buyers", "sum")).reset_index()
    return found.assign(repeat_rate=ratio(found.repeat_buyers, found.buyers))


@plain
def product_category_margin(t):
    rows = t.kept.merge(t.products.dropna(subset=["product_id"]), on="product_id", how="left")
    found = rows.groupby("product_category", dropna=False).agg(
        lines=("item_id", "size"), units=("quantity", "sum"), revenue_ttc_eur=("ttc", "sum"), revenue_ht_eur=("ht", "sum"),
        cost_eur=("cost", "sum"), net_margin_eur=("margin", "sum")).reset_index()
    return found.assign(margin_rate=ratio(found.net_margin_eur, found.revenue_ht_eur))


@plain
def returns_rate_by_category(t):
    rows = t.lines.merge(t.products.dropna(subset=["product_id"]), on="product_id", how="left")
    units = {f"units_{s.lower()}": rows.quantity.where(rows.item_status == s) for s in ("Delivered", "Returned", "Cancelled")}
    found = rows.assign(**units).groupby("product_category", dropna=False)[list(units)].sum().reset_index()
    return found.assign(return_rate=ratio(found.units_returned, found.units_delivered + found.units_returned))


@plain
def top_products_by_category(t):
    sums = t.kept.dropna(subset=["product_id"]).groupby("product_id").agg(revenue_ht_eur=("ht", "sum"), units=("quantity", "sum")).reset_index()
    rows = sums.merge(t.products[["product_id", "product_category"]].drop_duplicates(), on="product_id")
    rows = rows.assign(rank_by=-rows.revenue_ht_eur.round(6)).sort_values(["rank_by", "product_id"])
    rows["product_rank"] = rows.groupby("product_category", dropna=False).cumcount() + 1
    return rows[rows.product_rank <= 10]


@plain
def duplicate_rows_report(t):
    rows = []
    for name, table in t.raw.items():
        keys = table.iloc[:, 0]
        rows.append((name, table.columns[0], len(table), keys.isna().sum(), keys.nunique(), (keys.value_counts() > 1).sum(), table.duplicated().sum()))
    return pd.DataFrame(rows, columns=["table_name", "key_column", "rows", "null_keys", "distinct_keys", "repeated_keys", "duplicate_rows"])


@plain
def referential_integrity_report(t):
    relations = [("shop_orders.customer_id", "customers.id"), ("web_sessions.customer_id", "customers.id"),
                 ("email_engagement.customer_id", "customers.id"), ("order_items.order_id", "shop_orders.id"),
                 ("order_items.product_id", "products.id"), ("shop_orders.session_id", "web_sessions.session_id")]
    rows = []
    for relation in relations:
        child, parent = (t.raw[name.split(".")[0]][name.split(".")[1]] for name in relation)
        known = child.dropna()
        orphans = known[~known.isin(parent.dropna())]
        rows.append((*relation, len(known), child.isna().sum(), len(orphans), orphans.nunique()))
    return pd.DataFrame(rows, columns=["child", "parent", "rows_checked", "null_rows", "orphan_rows", "orphan_values"])


@pytest.fixture(scope="module")
def tables(spark, odd):
    return Tables(spark, odd)


def comparable(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows with missing values as None and numbers as floats, sorted by everything but fractions."""
    def value(v):
        if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
            return None
        return float(v) if isinstance(v, (int, float, np.number, np.bool_)) else v

    rows = [tuple(map(value, row)) for row in df[columns].astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda row: [str(round(v, 3) + 0.0 if isinstance(v, float) else v) for v in row])


@pytest.mark.parametrize("name", PLAIN)
def test_equals_the_plain_version(spark, odd, tables, name):
    actual = getattr(jobs, name)(spark, odd).toPandas()
    found, expected = comparable(actual, list(actual.columns)), comparable(PLAIN[name](tables), list(actual.columns))
    assert len(found) == len(expected) > 0
    for row, other in zip(found, expected):
        assert row == tuple(pytest.approx(v, rel=1e-6, abs=1e-6) if isinstance(v, float) else v for v in other)


def test_five_segments_split_new_customers(spark, odd):
    rows = jobs.rfm_segments_five(spark, odd).collect()
    for row in rows:
        recent, often = row.R_Score >= 3, row.F_Score >= 3
        expected = ("Champions / Loyal Customers" if often else "New Customers" if row.F_Score == 1 else "Potential") if recent else (
            "At Risk / Can't Lose Them" if often else "Lost / Hibernating")
        assert row.Customer_Segment == expected
    assert len({row.Customer_Segment for row in rows}) == 5


def test_percent_labels_round_halves_to_even(spark):
    shares = {0.0625: "6.2%", 0.0635: "6.4%", 0.5: "50.0%", 1.0: "100.0%", 0.0: "0.0%", 0.33333: "33.3%"}
    table = spark.createDataFrame([(share,) for share in shares], "share double")
    assert {row.share: row.label for row in table.select("share", percent_label("share").alias("label")).collect()} == shares
