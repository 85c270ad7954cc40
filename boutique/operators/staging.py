"""Staging models: each raw table as a typed, renamed view.

Staging keeps every row: nothing is filtered, trimmed, case-folded or
deduplicated, except the UTM tags, which are lower-cased.  Ids become decimal
strings.  Each function is a narrow projection, so Spark fuses it into the scan
and prunes the columns a consumer does not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutique.functions.columns import id_string

# Default for an order without a discount code.
NO_DISCOUNT_CODE = "NO_CODE"


def _ids(as_strings: bool):
    return id_string if as_strings else F.col


def stg_customers(customers: DataFrame, ids_as_strings: bool = True) -> DataFrame:
    """Staged customers.  With ``ids_as_strings=False`` ids keep their stored integer type, for
    joins that cast ids to strings only in their output (same rows, cheaper keys)."""
    return customers.select(
        _ids(ids_as_strings)("id").alias("customer_id"),
        F.col("signup_date").cast("date").alias("signup_date"),
        F.col("first_acquisition_channel").alias("acquisition_channel"),
        F.col("country"),
        F.col("age").cast("long").alias("customer_age"),
        F.col("gender").alias("customer_gender"),
    )


def stg_products(products: DataFrame) -> DataFrame:
    return products.select(
        id_string("id").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        F.col("cost_price").cast("double").alias("cost_price_eur"),
        F.col("retail_price").cast("double").alias("retail_price_ttc_eur"),
    )


def stg_orders(orders: DataFrame, ids_as_strings: bool = True) -> DataFrame:
    """Staged orders; ``ids_as_strings=False`` keeps the stored integer ids (see stg_customers)."""
    ident = _ids(ids_as_strings)
    return orders.select(
        ident("id").alias("order_id"),
        ident("customer_id").alias("customer_id"),
        ident("session_id").alias("session_id"),
        F.col("order_date").cast("date").alias("order_date"),
        F.col("status").alias("order_status"),
        F.col("payment_method"),
        F.col("shipping_fees").cast("double").alias("shipping_fees_eur"),
        F.coalesce(F.col("discount_code_used"), F.lit(NO_DISCOUNT_CODE)).alias("discount_code"),
    )


def stg_order_items(order_items: DataFrame, ids_as_strings: bool = True) -> DataFrame:
    """Staged order lines.  With ``ids_as_strings=False`` the ids keep their stored integer type,
    for aggregations that group by an id and cast it once per group instead of once per line."""
    ident = _ids(ids_as_strings)
    return order_items.select(
        ident("item_id").alias("item_id"),
        ident("order_id").alias("order_id"),
        ident("product_id").alias("product_id"),
        F.col("quantity").cast("long").alias("quantity"),
        F.col("item_status"),
        F.col("unit_price_paid_ttc").cast("double").alias("unit_price_paid_ttc_eur"),
        F.col("unit_tax_amount").cast("double").alias("unit_tax_amount_eur"),
        F.col("unit_cost").cast("double").alias("unit_cost_eur"),
    )


def stg_web_sessions(web_sessions: DataFrame, ids_as_strings: bool = True) -> DataFrame:
    """Staged sessions; ``ids_as_strings=False`` keeps the stored integer ids (see stg_customers)."""
    ident = _ids(ids_as_strings)
    return web_sessions.select(
        ident("session_id").alias("session_id"),
        ident("customer_id").alias("customer_id"),
        F.to_date(F.col("date")).alias("session_date"),
        F.lower(F.col("utm_source")).alias("utm_source"),
        F.lower(F.col("utm_medium")).alias("utm_medium"),
        F.lower(F.col("utm_campaign")).alias("utm_campaign"),
        F.col("device"),
        F.col("pages_viewed").cast("long").alias("pages_viewed"),
    )


def stg_marketing_performance(marketing: DataFrame) -> DataFrame:
    return marketing.select(
        F.col("date").cast("date").alias("date"),
        F.col("channel"),
        F.col("ad_spend").cast("double").alias("ad_spend_eur"),
        F.col("impressions").cast("long").alias("impressions"),
        F.col("clicks").cast("long").alias("clicks"),
    )


def stg_email_engagement(emails: DataFrame) -> DataFrame:
    return emails.select(
        id_string("email_id").alias("email_id"),
        id_string("customer_id").alias("customer_id"),
        F.to_date(F.col("date")).alias("email_date"),
        F.col("email_type"),
        F.col("event").alias("email_event"),
    )


STAGING_MODELS = {
    "stg_customers": ("customers", stg_customers),
    "stg_products": ("products", stg_products),
    "stg_orders": ("shop_orders", stg_orders),
    "stg_order_items": ("order_items", stg_order_items),
    "stg_web_sessions": ("web_sessions", stg_web_sessions),
    "stg_marketing_performance": ("marketing_performance", stg_marketing_performance),
    "stg_email_engagement": ("email_engagement", stg_email_engagement),
}


class Staged:
    """The staging views of one set of raw tables, built lazily."""

    def __init__(self, raw):
        self.raw = raw
        self._views: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._views:
            table, model = STAGING_MODELS[name]
            self._views[name] = model(self.raw[table])
        return self._views[name]

    @property
    def customers(self) -> DataFrame:
        return self["stg_customers"]

    @property
    def products(self) -> DataFrame:
        return self["stg_products"]

    @property
    def orders(self) -> DataFrame:
        return self["stg_orders"]

    @property
    def order_items(self) -> DataFrame:
        return self["stg_order_items"]

    @property
    def web_sessions(self) -> DataFrame:
        return self["stg_web_sessions"]

    @property
    def marketing(self) -> DataFrame:
        return self["stg_marketing_performance"]

    @property
    def emails(self) -> DataFrame:
        return self["stg_email_engagement"]

    def register_views(self) -> list[str]:
        """Create or replace the seven staging views in the session catalog."""
        for name in STAGING_MODELS:
            self[name].createOrReplaceTempView(name)
        return list(STAGING_MODELS)
