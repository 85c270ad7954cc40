"""Warehouse tables kept current by merging changes instead of rebuilding them.

The tables are keyed (``boutique.sources.keyed``): a merge writes the rows of its own batch and
replaces them by key, so repeating it after a failure cannot double-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutique.operators import cohorts, finance
from boutique.operators.staging import stg_customers, stg_order_items, stg_orders
from boutique.sources.keyed import merge_keyed_table, read_keyed_table, write_keyed_table

# Finance mart ---------------------------------------------------------------------

ORDER_KEY = "order_id"


def _financials(order_items: DataFrame) -> DataFrame:
    """Financials by stored integer id, so that joins with orders need no second shuffle of them."""
    return finance.int_orders_financial_aggregated(
        finance.int_order_items_enriched(stg_order_items(order_items, ids_as_strings=False)), ids_as_strings=False)


def finance_mart_from_raw(orders: DataFrame, order_items: DataFrame, customers: DataFrame) -> DataFrame:
    """The finance mart of a batch of raw orders and lines (customers read whole)."""
    return finance.mart_finance_dashboard(stg_orders(orders, ids_as_strings=False), _financials(order_items),
                                          stg_customers(customers, ids_as_strings=False))


def store_finance_mart(path: str, orders: DataFrame, order_items: DataFrame, customers: DataFrame) -> None:
    """Build the finance mart from a first batch and store it as a keyed table."""
    write_keyed_table(finance_mart_from_raw(orders, order_items, customers), path, [ORDER_KEY])


def touched_orders(batch_orders: DataFrame, batch_items: DataFrame) -> DataFrame:
    """Ids of the orders that a batch of raw orders and lines names, on an order or on a line."""
    return (batch_orders.select(F.col("id").alias("order_id"))
            .unionByName(batch_items.select("order_id")).where(F.col("order_id").isNotNull()).distinct())


def _orders_among(touched: DataFrame, orders: DataFrame) -> DataFrame:
    return orders.join(touched.withColumnRenamed("order_id", "id"), "id", "left_semi").select(orders.columns)


def _as_strings(touched: DataFrame) -> DataFrame:
    return touched.select(F.col("order_id").cast("string").alias("order_id"))


def merge_finance_mart(path: str, batch_orders: DataFrame, batch_items: DataFrame,
                       orders: DataFrame, order_items: DataFrame, customers: DataFrame) -> None:
    """Merge a batch of raw orders and lines into the stored finance mart, keyed on order_id.

    ``orders`` and ``order_items`` hold all raw rows so far, the batch included.  Every order the
    batch names is rebuilt from all its rows there, so a late line adds to its order.  Lines are added up
    before they meet the orders: totals are fewer to shuffle than lines.
    """
    touched = touched_orders(batch_orders, batch_items)
    rebuilt = finance_mart_from_raw(_orders_among(touched, orders), order_items, customers)
    merge_keyed_table(path, rebuilt, [ORDER_KEY], replaced=_as_strings(touched))


# Customer lifetime value ------------------------------------------------------------

CUSTOMER_KEY = "customer_id"


def delivered_order_facts(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per delivered order row with financials: customer, order, date, net value, margin."""
    facts = cohorts.delivered_order_facts(stg_orders(orders, ids_as_strings=False), _financials(order_items))
    return facts.withColumns({key: F.col(key).cast("string") for key in (ORDER_KEY, CUSTOMER_KEY)})


def _lifetime_rows(customers: DataFrame, facts: DataFrame, customer_ids: DataFrame | None = None) -> DataFrame:
    staged = stg_customers(customers)
    if customer_ids is not None:
        staged = staged.join(customer_ids, CUSTOMER_KEY, "left_semi")
    return cohorts.lifetime_values(staged, facts)


def store_customer_lifetime_value(facts_path: str, table_path: str, orders: DataFrame, order_items: DataFrame,
                                  customers: DataFrame) -> None:
    """Build the lifetime value table from a first batch; keep its delivered-order facts beside it."""
    write_keyed_table(delivered_order_facts(orders, order_items), facts_path, [ORDER_KEY])
    facts = read_keyed_table(orders.sparkSession, facts_path)
    write_keyed_table(_lifetime_rows(customers, facts), table_path, [CUSTOMER_KEY])


def upsert_customer_lifetime_value(spark: SparkSession, facts_path: str, table_path: str, batch_orders: DataFrame,
                                   batch_items: DataFrame, orders: DataFrame, order_items: DataFrame,
                                   customers: DataFrame) -> None:
    """Upsert the customers whose delivered orders a new batch adds, completes or takes away.

    ``orders`` and ``order_items`` hold all raw rows so far, the batch included.  The facts of the
    orders that the batch names are rebuilt; their customers' rows are then recomputed from all their
    facts.  The facts are stored last: a run that dies in between finds the old ones and, when it is
    repeated, the same customers.
    """
    touched = touched_orders(batch_orders, batch_items).checkpoint()
    ids = _as_strings(touched)
    batch_facts = delivered_order_facts(_orders_among(touched, orders), order_items).checkpoint()
    stored = read_keyed_table(spark, facts_path)
    changed = (stored.join(ids, ORDER_KEY, "left_semi").select(CUSTOMER_KEY)
               .unionByName(batch_facts.select(CUSTOMER_KEY)).where(F.col(CUSTOMER_KEY).isNotNull())
               .distinct().checkpoint())
    facts = stored.join(ids, ORDER_KEY, "left_anti").unionByName(batch_facts).join(changed, CUSTOMER_KEY, "left_semi")
    merge_keyed_table(table_path, _lifetime_rows(customers, facts, changed), [CUSTOMER_KEY], replaced=changed)
    merge_keyed_table(facts_path, batch_facts, [ORDER_KEY], replaced=ids)
