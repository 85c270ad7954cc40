"""Raw tables: declared schemas and a validating loader.

The seven raw tables are the shop's CSV exports as loaded into the warehouse.
Their schemas are fixed here; nothing is inferred.  Loading fails at once,
naming the table or column, when an input is missing or mistyped, so a job
never runs half-way on a broken input.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of each raw table, in export column order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("first_acquisition_channel", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("gender", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("cost_price", T.DoubleType()),
        T.StructField("retail_price", T.DoubleType()),
    ]),
    "shop_orders": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("shipping_fees", T.DoubleType()),
        T.StructField("discount_code_used", T.StringType()),
    ]),
    "order_items": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("item_status", T.StringType()),
        T.StructField("unit_price_paid_ttc", T.DoubleType()),
        T.StructField("unit_tax_amount", T.DoubleType()),
        T.StructField("unit_cost", T.DoubleType()),
    ]),
    "web_sessions": T.StructType([
        T.StructField("session_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("pages_viewed", T.LongType()),
    ]),
    "marketing_performance": T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ad_spend", T.DoubleType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
    ]),
    "email_engagement": T.StructType([
        T.StructField("email_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("email_type", T.StringType()),
        T.StructField("event", T.StringType()),
    ]),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Tables that only some shops have; just the analyses that read them need them.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "campaign_spend": T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("ad_spend", T.DoubleType()),
    ]),
}

# Types a stored column may have and still be read as the declared type.
_COMPATIBLE = {
    T.TimestampNTZType: (T.TimestampNTZType, T.TimestampType),
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
}


class MissingInputError(ValueError):
    """An input table or one of its columns is missing or has the wrong type."""


def check_columns(df: DataFrame, table: str, schema: T.StructType) -> None:
    """Raise MissingInputError naming the first declared column that is absent or mistyped."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in stored:
            raise MissingInputError(f"table {table!r} has no column {field.name!r}")
        accepted = _COMPATIBLE.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(stored[field.name], accepted):
            raise MissingInputError(
                f"column {table}.{field.name} is {stored[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, casting compatible stored types to the declared ones.

    A stored timestamp with a zone is read as wall-clock time, as the exports carry no zone.
    """
    cols = []
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        c = df[field.name]
        if stored[field.name] != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_raw_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read raw table ``table`` stored as ``<folder>/<table>.parquet`` (a file or a folder).

    The result has exactly the declared columns, in declared order.  Column pruning and
    filter pushdown still reach the Parquet scan, as this is a plain projection.
    """
    schema = RAW_SCHEMAS.get(table) or OPTIONAL_SCHEMAS.get(table)
    if schema is None:
        raise MissingInputError(f"unknown raw table {table!r}")
    path = os.path.join(folder, f"{table}.parquet") if "://" not in folder else f"{folder}/{table}.parquet"
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise MissingInputError(f"raw table {table!r} not found at {path}") from exc
    check_columns(df, table, schema)
    return conform(df, schema)


class RawTables:
    """Lazy access to the raw tables of one folder; each table is read when first asked for.

    ``frames`` gives some tables as DataFrames instead, for instance cleaned ones.
    """

    def __init__(self, spark: SparkSession, folder: str | None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_raw_table(self.spark, self.folder, table)
        return self._frames[table]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def orders(self) -> DataFrame:
        return self["shop_orders"]

    @property
    def order_items(self) -> DataFrame:
        return self["order_items"]

    @property
    def web_sessions(self) -> DataFrame:
        return self["web_sessions"]

    @property
    def marketing_performance(self) -> DataFrame:
        return self["marketing_performance"]

    @property
    def email_engagement(self) -> DataFrame:
        return self["email_engagement"]
