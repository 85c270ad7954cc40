"""Erasure of customers: their traces leave the raw tables while the shop's figures stay the same.

Visits and e-mail events of the customers are deleted.  Their customer and order rows stay, because
revenue is counted from them, under a new customer id and without age, gender and visit.  The new id is
a hash of the old one with a secret that exists only while the job runs: all tasks and retries give
a customer the same id, no table maps old ids to new ones, and afterwards nobody can.

The erased tables are written beside the raw ones, which their owner then replaces.  Each run writes
all tables whole, so a run that was stopped is repaired by running it again.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutique.functions.joins import left_join_nullable_key
from boutique.plans.layers import Layers
from boutique.plans.warehouse import MART_TABLES
from boutique.sources.raw import RawTables
from boutique.sources.sinks import write_table

# Where each raw table holds customer ids.
CUSTOMER_ID_COLUMNS = {"customers": "id", "shop_orders": "customer_id", "web_sessions": "customer_id",
                       "email_engagement": "customer_id"}
# New ids spread over this many values, so that two customers hardly ever share one.
_NEW_IDS = 1 << 60


class ErasureError(RuntimeError):
    """A customer who was to be erased can still be found."""


def marked(df: DataFrame, key: str, keys: DataFrame, mark: str) -> DataFrame:
    """``df`` with a boolean column ``mark``: whether its ``key`` is among the distinct ``keys``."""
    found = keys.select(F.col(keys.columns[0]).alias(key), F.lit(True).alias("_found"))
    return left_join_nullable_key(df, found, key).withColumn(mark, F.coalesce("_found", F.lit(False))).drop("_found")


def new_customer_ids(raw: RawTables, requested: DataFrame) -> Column:
    """New id of the customer in column ``customer_id``: above all ids in use, and no two alike."""
    tops = [raw[table].agg(F.max(column)).first()[0] for table, column in CUSTOMER_ID_COLUMNS.items()]
    lowest = max((top for top in tops if top is not None), default=0) + 1
    while True:
        digest = F.sha2(F.concat(F.lit(secrets.token_hex(32)), F.col("customer_id").cast("string")), 256)
        new_id = F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), F.lit(_NEW_IDS)) + F.lit(lowest)
        found = requested.agg(F.count("customer_id").alias("customers"), F.countDistinct(new_id).alias("new_ids")).first()
        if found.customers == found.new_ids:
            return new_id


def _changes(table: str, df: DataFrame, mark: str, deletes: bool) -> DataFrame:
    changed = F.count_if(mark)
    return df.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows_before"),
                  (changed if deletes else F.lit(0)).cast("long").alias("rows_deleted"),
                  (F.lit(0) if deletes else changed).cast("long").alias("rows_rewritten"))


def check_erased(tables: dict[str, DataFrame], requested: DataFrame) -> None:
    """Raise ErasureError naming a table that still holds a requested customer's id."""
    for table, ids in tables.items():
        if ids.join(requested, ids[ids.columns[0]] == requested["customer_id"], "left_semi").limit(1).count():
            raise ErasureError(f"table {table!r} still holds a customer who was to be erased")


def erase_customers(spark: SparkSession, raw_folder: str, requests: DataFrame, folder: str) -> DataFrame:
    """Erase the customers in column ``customer_id`` of ``requests``; repeats and NULLs there are ignored.

    Deleted are web visits of a requested customer or named on one of their orders, and all events of
    e-mails sent to them.  Writes the four tables that hold customers and the three marts built from
    them under ``folder``, then checks that no requested id is left.  Returns per table its rows before
    and after, and how many were deleted or rewritten.
    """
    raw = RawTables(spark, raw_folder)
    # Kept by the executors for this run only: a stored list would be a trace itself.
    requested = requests.select(F.col("customer_id").cast("long")).dropna().distinct().persist()
    try:
        return _erased(spark, raw_folder, raw, requested, folder)
    finally:
        requested.unpersist()


def _erased(spark: SparkSession, raw_folder: str, raw: RawTables, requested: DataFrame, folder: str) -> DataFrame:
    new_id = new_customer_ids(raw, requested)

    customers = marked(raw.customers.withColumnRenamed("id", "customer_id"), "customer_id", requested, "_erased")
    orders = marked(raw.orders, "customer_id", requested, "_erased")
    named_visits = orders.where("_erased").select("session_id").dropna().distinct()
    visits = marked(marked(raw.web_sessions, "customer_id", requested, "_own"), "session_id", named_visits, "_named")
    visits = visits.withColumn("_erased", F.col("_own") | F.col("_named"))
    emails = marked(raw.email_engagement, "customer_id", requested, "_own")
    mails = emails.where("_own").select("email_id").dropna().distinct()
    emails = marked(emails, "email_id", mails, "_mailed").withColumn("_erased", F.col("_own") | F.col("_mailed"))

    def rewritten(df: DataFrame, columns: list[str], removed: tuple[str, ...]) -> DataFrame:
        kept = {c: F.when(~F.col("_erased"), F.col(c)) for c in removed}
        return df.withColumns(kept | {"customer_id": F.when(F.col("_erased"), new_id).otherwise(F.col("customer_id"))}).select(columns)

    customer_columns = [F.col("customer_id").alias("id") if c == "id" else F.col(c) for c in raw.customers.columns]
    erased = {
        "customers": rewritten(customers, customer_columns, ("age", "gender")),
        "shop_orders": rewritten(orders, raw.orders.columns, ("session_id",)),
        "web_sessions": visits.where("not _erased").select(raw.web_sessions.columns),
        "email_engagement": emails.where("not _erased").select(raw.email_engagement.columns),
    }
    stored = {table: write_table(df, f"{folder}/{table}.parquet") for table, df in erased.items()}
    layers = Layers(spark, raw=RawTables(spark, raw_folder, stored))
    marts = {name: write_table(layers.model(name), f"{folder}/{name}") for name in MART_TABLES}
    ids = {table: stored[table].select(column) for table, column in CUSTOMER_ID_COLUMNS.items()}
    ids["mart_customer_lifetime_value"] = marts["mart_customer_lifetime_value"].select(F.col("customer_id").cast("long"))
    check_erased(ids, requested)

    changes = (_changes("customers", customers, "_erased", deletes=False)
               .unionByName(_changes("shop_orders", orders, "_erased", deletes=False))
               .unionByName(_changes("web_sessions", visits, "_erased", deletes=True))
               .unionByName(_changes("email_engagement", emails, "_erased", deletes=True)))
    changes = changes.withColumn("rows_after", F.col("rows_before") - F.col("rows_deleted"))
    return spark.createDataFrame(changes.collect(), changes.schema)
