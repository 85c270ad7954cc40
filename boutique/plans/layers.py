"""The model graph of one set of raw tables: staging, intermediate, marts, and the delivered base.

Each model is built lazily, once, as a DataFrame; nothing runs until an action.
Jobs and plans ask this object for the models they need, so a model used by
several analyses is defined once (and can be persisted or written once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boutique.operators import cohorts, finance, marketing
from boutique.operators.staging import Staged, stg_customers, stg_order_items, stg_orders, stg_web_sessions
from boutique.sources.raw import RawTables


class Layers:
    def __init__(self, spark: SparkSession, raw_folder: str | None = None, *, raw: RawTables | None = None):
        self.spark = spark
        self.raw = raw if raw is not None else RawTables(spark, raw_folder)
        self.stg = Staged(self.raw)
        self._cache: dict[str, DataFrame] = {}

    def _model(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def override(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (e.g. a stored copy) wherever model ``name`` is needed."""
        self._cache[name] = df
        if name == "int_orders_financial_aggregated":
            # The marts join on integer ids; the stored copy holds them as decimal strings.
            self._cache["_financials_by_stored_ids"] = df.withColumn("order_id", df["order_id"].cast("long"))

    @property
    def enriched(self) -> DataFrame:
        return self._model("int_order_items_enriched",
                           lambda: finance.int_order_items_enriched(self.stg.order_items))

    @property
    def enriched_by_stored_ids(self) -> DataFrame:
        """Line amounts keyed by the stored integer ids, for aggregations by order."""
        return self._model("_enriched_by_stored_ids",
                           lambda: finance.int_order_items_enriched(
                               stg_order_items(self.raw.order_items, ids_as_strings=False)))

    @property
    def financials(self) -> DataFrame:
        return self._model("int_orders_financial_aggregated",
                           lambda: finance.int_orders_financial_aggregated(self.enriched_by_stored_ids))

    # The marts join on the stored integer ids and cast them to strings in their output.

    @property
    def orders_by_stored_ids(self) -> DataFrame:
        return self._model("_orders_by_stored_ids", lambda: stg_orders(self.raw.orders, ids_as_strings=False))

    @property
    def _customers_by_stored_ids(self) -> DataFrame:
        return self._model("_customers_by_stored_ids",
                           lambda: stg_customers(self.raw.customers, ids_as_strings=False))

    @property
    def financials_by_stored_ids(self) -> DataFrame:
        return self._model("_financials_by_stored_ids", lambda: finance.int_orders_financial_aggregated(
            self.enriched_by_stored_ids, ids_as_strings=False))

    @property
    def finance_mart(self) -> DataFrame:
        return self._model("mart_finance_dashboard",
                           lambda: finance.mart_finance_dashboard(self.orders_by_stored_ids,
                                                                  self.financials_by_stored_ids,
                                                                  self._customers_by_stored_ids))

    @property
    def attribution_mart(self) -> DataFrame:
        return self._model("mart_marketing_attribution",
                           lambda: marketing.mart_marketing_attribution(
                               self.orders_by_stored_ids,
                               stg_web_sessions(self.raw.web_sessions, ids_as_strings=False),
                               self.financials_by_stored_ids))

    @property
    def lifetime_value_mart(self) -> DataFrame:
        return self._model("mart_customer_lifetime_value",
                           lambda: cohorts.mart_customer_lifetime_value(self._customers_by_stored_ids,
                                                                        self.orders_by_stored_ids,
                                                                        self.financials_by_stored_ids))

    @property
    def delivered_base(self) -> DataFrame:
        return self._model("delivered_order_base",
                           lambda: cohorts.delivered_order_base(self.orders_by_stored_ids,
                                                                self.enriched_by_stored_ids,
                                                                self._customers_by_stored_ids))

    @property
    def cohort_activity(self) -> DataFrame:
        return self._model("cohort_activity", lambda: cohorts.cohort_activity(self.delivered_base))

    def model(self, name: str) -> DataFrame:
        """A model by its table name."""
        lookup = {
            "int_order_items_enriched": lambda: self.enriched,
            "int_orders_financial_aggregated": lambda: self.financials,
            "mart_finance_dashboard": lambda: self.finance_mart,
            "mart_marketing_attribution": lambda: self.attribution_mart,
            "mart_customer_lifetime_value": lambda: self.lifetime_value_mart,
        }
        if name in lookup:
            return lookup[name]()
        return self.stg[name]
