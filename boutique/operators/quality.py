"""Data-quality reports and validation of the raw exports.

Every check is an aggregation or a join on pre-aggregated keys: child references are
counted per distinct value before they meet the parent keys, so a hot key (the guest
account) is one row by then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutique.functions.joins import left_join_nullable_key
from boutique.sources.sinks import write_table


def tracking_anomalies(stg_web_sessions: DataFrame) -> DataFrame:
    """Session rows with a NULL id, a NULL date, an id on two or more rows, or fewer than one page
    viewed, with every reason that applies joined by ','."""
    counts = (stg_web_sessions.where(F.col("session_id").isNotNull())
              .groupBy("session_id").agg(F.count(F.lit(1)).alias("_rows")))
    flagged = left_join_nullable_key(stg_web_sessions, counts, "session_id")
    reason = F.concat_ws(",",
                         F.when(F.col("session_id").isNull(), F.lit("null_session_id")),
                         F.when(F.col("session_date").isNull(), F.lit("null_session_date")),
                         F.when(F.col("_rows") >= 2, F.lit("repeated_session_id")),
                         F.when(F.col("pages_viewed") < 1, F.lit("pages_below_one")))
    return (flagged.withColumn("reason", reason)
            .where(F.col("reason") != "")
            .select(*stg_web_sessions.columns, "reason"))


# Foreign keys between the raw tables: (child table, column, parent table, column).
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "customers", "id"),
    ("web_sessions", "customer_id", "customers", "id"),
    ("email_engagement", "customer_id", "customers", "id"),
    ("order_items", "order_id", "shop_orders", "id"),
    ("order_items", "product_id", "products", "id"),
    ("shop_orders", "session_id", "web_sessions", "session_id"),
)


def referential_integrity(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row: rows checked, NULL rows, orphan rows and distinct orphan values of one reference.

    Child rows are first counted per distinct value, then flagged against the distinct
    parent keys, then summed in one aggregate.
    """
    per_value = child.groupBy(F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    parents = (parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
               .withColumn("_known", F.lit(True)))
    flagged = left_join_nullable_key(per_value, parents, "_v")
    present, orphan = F.col("_v").isNotNull(), F.col("_v").isNotNull() & F.col("_known").isNull()
    return flagged.agg(
        F.coalesce(F.sum(F.when(present, F.col("_n"))), F.lit(0)).alias("rows_checked"),
        F.coalesce(F.sum(F.when(~present, F.col("_n"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).alias("orphan_rows"),
        F.count(F.when(orphan, F.lit(1))).alias("orphan_values"))


def referential_integrity_report(raw) -> DataFrame:
    """Orphan references for each foreign key between the raw tables (``raw`` maps table names
    to DataFrames)."""
    parts = []
    for child, child_col, parent, parent_col in FOREIGN_KEYS:
        stats = referential_integrity(raw[child], child_col, raw[parent], parent_col)
        parts.append(stats.select(F.lit(f"{child}.{child_col}").alias("child"),
                                  F.lit(f"{parent}.{parent_col}").alias("parent"),
                                  F.col("rows_checked").cast("long"), F.col("null_rows").cast("long"),
                                  F.col("orphan_rows").cast("long"), F.col("orphan_values").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows(table_name: str, df: DataFrame) -> DataFrame:
    """One row for a raw table: rows, NULL first-column keys, distinct and repeated keys, and
    exact duplicate rows (rows minus distinct rows, NULL equal to NULL).

    Three chained aggregations: per distinct row, per key, then the totals.
    """
    key = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(F.col(key).alias("_k")).agg(F.sum("_copies").alias("_n"),
                                                           F.count(F.lit(1)).alias("_versions"))
    known = F.col("_k").isNotNull()
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(~known, F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.count(F.when(known, 1)).alias("distinct_keys"),
        F.count(F.when(known & (F.col("_n") >= 2), 1)).alias("repeated_keys"),
        F.coalesce(F.sum("_versions"), F.lit(0)).alias("_distinct_rows"))
    return totals.select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
                         F.col("rows").cast("long"), F.col("null_keys").cast("long"),
                         F.col("distinct_keys").cast("long"), F.col("repeated_keys").cast("long"),
                         (F.col("rows") - F.col("_distinct_rows")).cast("long").alias("duplicate_rows"))


def duplicate_rows_report(raw, tables) -> DataFrame:
    """``duplicate_rows`` for each named raw table, one row each."""
    return reduce(DataFrame.unionByName, [duplicate_rows(t, raw[t]) for t in tables])


def customer_version_conflicts(customers: DataFrame) -> DataFrame:
    """Customer ids exported as two or more distinct rows, and the columns that differ among them.

    Exact copies collapse first.  A column differs when it holds two distinct values, or a
    value and a NULL.
    """
    versions = customers.distinct()
    value_cols = [c for c in customers.columns if c != "id"]
    aggs = [F.count(F.lit(1)).alias("versions")]
    for c in value_cols:
        aggs.append((F.countDistinct(c) + F.when(F.count(c) < F.count(F.lit(1)), 1).otherwise(0)).alias(f"_d_{c}"))
    per_id = versions.groupBy("id").agg(*aggs).where(F.col("versions") >= 2)
    differing = F.array_compact(F.array(*[F.when(F.col(f"_d_{c}") > 1, F.lit(c)) for c in value_cols]))
    return per_id.select(F.col("id").cast("string").alias("customer_id"),
                         F.col("versions").cast("long"), differing.alias("differing_columns"))


# Reasons a raw order line is quarantined, in reporting order.
QUARANTINE_REASONS = ("unknown_order", "unknown_product", "bad_quantity", "missing_amount",
                      "tax_above_price", "duplicate_item")


def quarantine_reasons(order_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Raw order lines with a ``reasons`` column: every failed check joined by ',' ('' when clean).

    Copies of one item_id are told apart by their position in the stored files
    (file path, row index), which stays the same if a task is retried; all copies but the
    first are flagged as duplicates.  The per-item first position is an aggregate, so a
    group of copies holding many rows is combined map-side.
    """
    lines = order_items.withColumn("_row", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    known_orders = orders.select(F.col("id").alias("order_id")).distinct().withColumn("_order_known", F.lit(True))
    known_products = (products.select(F.col("id").alias("product_id")).distinct()
                      .withColumn("_product_known", F.lit(True)))
    firsts = lines.groupBy("item_id").agg(F.min("_row").alias("_first_row"))
    checked = (lines.join(known_orders, "order_id", "left")
               .join(firsts, "item_id", "left"))
    checked = left_join_nullable_key(checked, known_products, "product_id")
    amounts = [F.col(c) for c in ("unit_price_paid_ttc", "unit_tax_amount", "unit_cost")]
    reasons = F.concat_ws(",",
                          F.when(F.col("_order_known").isNull(), F.lit("unknown_order")),
                          F.when(F.col("_product_known").isNull(), F.lit("unknown_product")),
                          F.when(F.col("quantity").isNull() | (F.col("quantity") < 1), F.lit("bad_quantity")),
                          F.when(reduce(lambda a, b: a | b, [c.isNull() for c in amounts]), F.lit("missing_amount")),
                          F.when(F.col("unit_tax_amount") > F.col("unit_price_paid_ttc"), F.lit("tax_above_price")),
                          F.when(F.col("_row") != F.col("_first_row"), F.lit("duplicate_item")))
    return checked.select(*order_items.columns, reasons.alias("reasons"))


def quarantine_order_items(order_items: DataFrame, orders: DataFrame, products: DataFrame,
                           clean_path: str, quarantine_path: str) -> DataFrame:
    """Split raw order lines into a clean table and a quarantine table with reasons, written once
    each from one checkpointed validation pass; returns the stored quarantine table.

    Every input line lands in exactly one of the two tables.
    """
    checked = quarantine_reasons(order_items, orders, products).checkpoint(eager=True)
    write_table(checked.where(F.col("reasons") == "").drop("reasons"), clean_path)
    return write_table(checked.where(F.col("reasons") != ""), quarantine_path)
