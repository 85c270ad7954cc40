"""The streaming jobs.

Each ``start_*`` function starts one query and returns it.  With ``available_now`` the
query processes every file present and stops (a scheduled run); otherwise it keeps
running.  Starting again with the same checkpoint resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boutique.operators.finance import int_order_items_enriched, int_orders_financial_aggregated, kept_lines
from boutique.operators.marketing import DEFAULT_UTM_SOURCE, UTM_KEYS, mart_marketing_attribution
from boutique.operators.staging import stg_customers, stg_order_items, stg_orders, stg_web_sessions
from boutique.sources.keyed import merge_keyed_table, read_keyed_table
from boutique.sources.raw import RAW_SCHEMAS
from boutique.streaming import read_raw_stream, use_rocksdb_state


def _start(df: DataFrame, checkpoint: str, on_batch, available_now: bool, output_mode: str = "update") -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _merge_changed(table_path: str, keys: list[str]):
    def on_batch(changed: DataFrame, batch_id: int) -> None:
        merge_keyed_table(table_path, changed, keys)
    return on_batch


ORDER_TOTALS_KEYS = ["order_id"]


def start_order_financials(spark: SparkSession, lines_folder: str, checkpoint: str, table_path: str, *,
                           max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Per-order totals of the non-cancelled lines, kept current as order lines stream in.

    The running totals live in the state store; each micro-batch emits the orders whose
    totals changed (update mode) and they replace those orders' rows in the table.
    """
    use_rocksdb_state(spark)
    lines = read_raw_stream(spark, lines_folder, "order_items", max_files_per_trigger)
    totals = int_orders_financial_aggregated(int_order_items_enriched(stg_order_items(lines)))
    return _start(totals, checkpoint, _merge_changed(table_path, ORDER_TOTALS_KEYS), available_now)


SESSION_COUNT_KEYS = ["session_date", "utm_source"]


def start_sessions_by_source_daily(spark: SparkSession, sessions_folder: str, checkpoint: str, table_path: str, *,
                                   max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Tracked sessions per visit day and lower-cased UTM source ('organic/direct' when missing).

    No watermark: a visit older than rows already seen still counts toward its own day.
    """
    sessions = stg_web_sessions(read_raw_stream(spark, sessions_folder, "web_sessions", max_files_per_trigger))
    counts = (sessions.groupBy("session_date",
                               F.coalesce(F.col("utm_source"), F.lit(DEFAULT_UTM_SOURCE)).alias("utm_source"))
              .agg(F.count(F.lit(1)).alias("sessions")))
    return _start(counts, checkpoint, _merge_changed(table_path, SESSION_COUNT_KEYS), available_now)


EMAIL_EVENT_KEYS = ["event_date", "email_type", "event"]


def start_email_events_dedup(spark: SparkSession, emails_folder: str, checkpoint: str, table_path: str, *,
                             max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Distinct e-mail events per (event day, type, event), dropping webhook retries.

    Rows equal in all five columns are one event however far apart they arrive, so the
    deduplication state keeps every event seen; it lives in RocksDB so it can outgrow
    executor memory.
    """
    use_rocksdb_state(spark)
    events = read_raw_stream(spark, emails_folder, "email_engagement", max_files_per_trigger)
    distinct_events = events.dropDuplicates(list(RAW_SCHEMAS["email_engagement"].fieldNames()))
    counts = (distinct_events.groupBy(F.to_date("date").alias("event_date"), "email_type", "event")
              .agg(F.count(F.lit(1)).alias("events")))
    return _start(counts, checkpoint, _merge_changed(table_path, EMAIL_EVENT_KEYS), available_now)


# Order attributes carried through the per-order streaming aggregate.
ORDER_ATTRIBUTES = ("customer_id", "order_date", "order_status", "payment_method", "shipping_fees_eur",
                    "discount_code")
# Running sums per order: (mart column, line amount column).
LINE_SUMS = (
    ("order_revenue_ttc_eur", "total_ttc_eur"),
    ("order_revenue_ht_eur", "total_ht_eur"),
    ("order_tax_eur", "total_tax_eur"),
    ("order_total_cost_eur", "total_cost_eur"),
    ("order_net_margin_eur", "net_margin_eur"),
)


def start_finance_mart(spark: SparkSession, orders_folder: str, lines_folder: str, customers: DataFrame,
                       checkpoint: str, mart_path: str, *, max_files_per_trigger: int = 1,
                       available_now: bool = True) -> StreamingQuery:
    """The finance mart kept current from two streams, orders and order lines, in one query.

    Order rows and non-cancelled lines are tagged and aggregated together by order id in the
    checkpointed state store: copies of the order row, its attributes (copies are identical),
    the line count and the line sums.  Each micro-batch emits the orders whose aggregate
    changed; those with both an order row and a line become one mart row per copy, are joined
    to the (fixed) customers and merged into the mart by order_id.  An order's row thus
    appears once both sides have arrived, in either order, and changes when later lines
    arrive; a restart resumes from the checkpointed state without loss or repetition.
    """
    use_rocksdb_state(spark)
    orders = stg_orders(read_raw_stream(spark, orders_folder, "shop_orders", max_files_per_trigger),
                        ids_as_strings=False)
    lines = kept_lines(int_order_items_enriched(stg_order_items(
        read_raw_stream(spark, lines_folder, "order_items", max_files_per_trigger), ids_as_strings=False)))
    order_types = {f.name: f.dataType for f in orders.schema.fields}
    tagged = (orders.select(F.col("order_id").alias("key"), F.lit(True).alias("is_order"),
                            *ORDER_ATTRIBUTES, *[F.lit(None).cast("double").alias(a) for _, a in LINE_SUMS])
              .unionByName(lines.select(F.col("order_id").alias("key"), F.lit(False).alias("is_order"),
                                        *[F.lit(None).cast(order_types[c]).alias(c) for c in ORDER_ATTRIBUTES],
                                        *[F.col(a) for _, a in LINE_SUMS])))
    per_order = (tagged.groupBy("key")
                 .agg(F.count(F.when(F.col("is_order"), 1)).alias("_copies"),
                      F.count(F.when(~F.col("is_order"), 1)).alias("total_items_ordered"),
                      *[F.max(c).alias(c) for c in ORDER_ATTRIBUTES],
                      *[F.sum(a).alias(out) for out, a in LINE_SUMS]))
    demographics = stg_customers(customers, ids_as_strings=False).select(
        "customer_id", "country", "customer_age", "customer_gender")

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        ready = (changed.where((F.col("_copies") > 0) & (F.col("total_items_ordered") > 0))
                 .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
                 .join(demographics, "customer_id", "inner")
                 .select(F.col("key").cast("string").alias("order_id"), "order_date", "order_status", "country",
                         "customer_age", "customer_gender", "payment_method", "discount_code",
                         "shipping_fees_eur", F.col("total_items_ordered").cast("long"),
                         *[out for out, _ in LINE_SUMS]))
        merge_keyed_table(mart_path, ready, ["order_id"])

    return _start(per_order, checkpoint, on_batch, available_now)


VISIT_COLUMNS = [*UTM_KEYS, "device"]
ORDER_COLUMNS = ["order_id", "order_date", "discount_code"]


def start_marketing_attribution(spark: SparkSession, orders_folder: str, sessions_folder: str, financials: DataFrame,
                                checkpoint: str, folder: str, *, max_files_per_trigger: int = 1,
                                available_now: bool = True) -> StreamingQuery:
    """The attribution mart kept current from streams of orders and visits, whichever of the two comes first.

    An order stands in the mart with the default UTM tags until the visit that it names arrives, however
    late.  What has arrived is kept in tables under ``folder``, not in streaming state, which would
    have to forget old visits or grow for ever.  A batch gives new rows to its own orders and to
    earlier orders that name one of its visits.  Rows are stored under the number of their batch, so a
    batch that is repeated after a restart replaces itself.  ``financials`` hold stored integer ids.
    The mart is the table ``mart_marketing_attribution`` in ``folder``.
    """
    orders = stg_orders(read_raw_stream(spark, orders_folder, "shop_orders", max_files_per_trigger), ids_as_strings=False)
    visits = stg_web_sessions(read_raw_stream(spark, sessions_folder, "web_sessions", max_files_per_trigger), ids_as_strings=False)
    # A visit without an id is named by no order.
    arriving = (orders.select("session_id", *ORDER_COLUMNS, F.lit(True).alias("is_order"))
                .unionByName(visits.where(F.col("session_id").isNotNull()).select("session_id", *VISIT_COLUMNS, F.lit(False).alias("is_order")),
                             allowMissingColumns=True))

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        merge_keyed_table(f"{folder}/arrived", rows.withColumn("batch", F.lit(batch_id)), ["batch"])
        arrived = read_keyed_table(spark, f"{folder}/arrived")
        every_order, every_visit = arrived.where("is_order"), arrived.where("not is_order")
        new = arrived.where(F.col("batch") == batch_id)
        visited = every_order.join(new.where("not is_order").select("session_id").distinct(), "session_id", "left_semi")
        changed = new.where("is_order").select("order_id").unionByName(visited.select("order_id")).distinct()
        current = every_order.join(changed, "order_id", "left_semi").select("session_id", *ORDER_COLUMNS)
        named = every_visit.join(current.select("session_id").distinct(), "session_id", "left_semi")
        mart = mart_marketing_attribution(current, named.select("session_id", *VISIT_COLUMNS), financials)
        merge_keyed_table(f"{folder}/mart_marketing_attribution", mart, ["order_id"])

    return _start(arriving, checkpoint, on_batch, available_now, output_mode="append")


def read_result(spark: SparkSession, table_path: str) -> DataFrame:
    return read_keyed_table(spark, table_path)
