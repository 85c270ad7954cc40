"""Jobs: each analysis run over a folder of raw Parquet tables.

Every function takes ``(spark, raw_folder)``, where ``raw_folder`` holds
``customers.parquet``, ``products.parquet``, ``shop_orders.parquet``,
``order_items.parquet``, ``web_sessions.parquet``, ``marketing_performance.parquet``
and ``email_engagement.parquet``, and returns a DataFrame.  Jobs whose output is a
stored table write it under the session's shared folder and return the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boutique.operators import (backtests, buyers, carryover, coalitions, cohorts, correlation, distribution, email, email_effect,
                                families, finance, lifecycle, marketing, models, products, quality,
                                reconciliation, rfm, staging)
from boutique.plans import analytics, dashboard, restatement, vat_return, warehouse
from boutique.plans.layers import Layers
from boutique.session import job_folder
from boutique.sources.raw import RAW_TABLES
from boutique.sources.sinks import write_table


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write model ``name`` as a table replaced whole, and return the stored table."""
    return write_table(df, f"{job_folder(spark, 'warehouse')}/{name}")


def _staging_view(spark: SparkSession, raw_folder: str, name: str) -> DataFrame:
    view = Layers(spark, raw_folder).stg[name]
    view.createOrReplaceTempView(name)
    return spark.table(name)


# Staging views -------------------------------------------------------------------

def stg_customers(spark: SparkSession, raw_folder: str) -> DataFrame:
    return _staging_view(spark, raw_folder, "stg_customers")


def stg_products(spark: SparkSession, raw_folder: str) -> DataFrame:
    return _staging_view(spark, raw_folder, "stg_products")


def stg_orders(spark: SparkSession, raw_folder: str) -> DataFrame:
    return _staging_view(spark, raw_folder, "stg_orders")


def stg_order_items(spark: SparkSession, raw_folder: str) -> DataFrame:
    return _staging_view(spark, raw_folder, "stg_order_items")


def stg_web_sessions(spark: SparkSession, raw_folder: str) -> DataFrame:
    return _staging_view(spark, raw_folder, "stg_web_sessions")


def stg_marketing_performance(spark: SparkSession, raw_folder: str) -> DataFrame:
    return _staging_view(spark, raw_folder, "stg_marketing_performance")


def stg_email_engagement(spark: SparkSession, raw_folder: str) -> DataFrame:
    return _staging_view(spark, raw_folder, "stg_email_engagement")


# Intermediate tables and marts ----------------------------------------------------

def int_order_items_enriched(spark: SparkSession, raw_folder: str) -> DataFrame:
    return _stored(spark, "int_order_items_enriched", Layers(spark, raw_folder).enriched)


def int_orders_financial_aggregated(spark: SparkSession, raw_folder: str) -> DataFrame:
    return _stored(spark, "int_orders_financial_aggregated", Layers(spark, raw_folder).financials)


def mart_finance_dashboard(spark: SparkSession, raw_folder: str) -> DataFrame:
    return _stored(spark, "mart_finance_dashboard", Layers(spark, raw_folder).finance_mart)


def mart_marketing_attribution(spark: SparkSession, raw_folder: str) -> DataFrame:
    return _stored(spark, "mart_marketing_attribution", Layers(spark, raw_folder).attribution_mart)


def mart_customer_lifetime_value(spark: SparkSession, raw_folder: str) -> DataFrame:
    return _stored(spark, "mart_customer_lifetime_value", Layers(spark, raw_folder).lifetime_value_mart)


# Cohorts ------------------------------------------------------------------------

def delivered_order_base(spark: SparkSession, raw_folder: str) -> DataFrame:
    return Layers(spark, raw_folder).delivered_base


def cohort_activity(spark: SparkSession, raw_folder: str) -> DataFrame:
    return Layers(spark, raw_folder).cohort_activity


def cohort_retention(spark: SparkSession, raw_folder: str) -> DataFrame:
    return cohorts.cohort_retention(Layers(spark, raw_folder).cohort_activity)


def cohort_retention_by_signups(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return cohorts.cohort_retention_by_signups(layers.cohort_activity, layers.stg.customers)


def cohort_retention_matrix(spark: SparkSession, raw_folder: str) -> DataFrame:
    return cohorts.cohort_retention_matrix(cohort_retention(spark, raw_folder))


def cohort_retention_matrix_long(spark: SparkSession, raw_folder: str) -> DataFrame:
    return cohorts.cohort_retention_matrix_long(cohort_retention(spark, raw_folder))


def cohort_cumulative_ltv(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return cohorts.cohort_cumulative_ltv(layers.delivered_base, layers.stg.customers)


def lifetime_value_by_channel_cohort(spark: SparkSession, raw_folder: str) -> DataFrame:
    return cohorts.lifetime_value_by_channel_cohort(Layers(spark, raw_folder).lifetime_value_mart)


def repeat_purchase_rate_by_cohort(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return cohorts.repeat_purchase_rate_by_cohort(layers.stg.customers, layers.stg.orders)


# RFM ----------------------------------------------------------------------------

def rfm_metrics(spark: SparkSession, raw_folder: str) -> DataFrame:
    return rfm.rfm_metrics(Layers(spark, raw_folder).delivered_base)


def rfm_scores(spark: SparkSession, raw_folder: str) -> DataFrame:
    return rfm.rfm_scores(rfm_metrics(spark, raw_folder))


def rfm_segments(spark: SparkSession, raw_folder: str) -> DataFrame:
    return rfm.rfm_segments(rfm_scores(spark, raw_folder))


def rfm_segments_five(spark: SparkSession, raw_folder: str) -> DataFrame:
    return rfm.rfm_segments_five(rfm_segments(spark, raw_folder))


def segment_shares(spark: SparkSession, raw_folder: str) -> DataFrame:
    return rfm.segment_shares(rfm_segments(spark, raw_folder))


def rfm_segment_migration(spark: SparkSession, raw_folder: str) -> DataFrame:
    return rfm.rfm_segment_migration(Layers(spark, raw_folder).delivered_base)


# Spend and revenue --------------------------------------------------------------

def daily_spend_revenue(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return correlation.daily_spend_revenue(layers.delivered_base, layers.stg.marketing)


def lagged_correlation(spark: SparkSession, raw_folder: str) -> DataFrame:
    return correlation.lagged_correlation(daily_spend_revenue(spark, raw_folder))


def lagged_correlation_calendar(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return correlation.lagged_correlation_calendar(layers.delivered_base, layers.stg.marketing)


def lagged_correlation_by_channel(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return correlation.lagged_correlation_by_channel(layers.delivered_base, layers.stg.marketing)


def distributed_lag_regression(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return correlation.distributed_lag_regression(layers.delivered_base, layers.stg.marketing)


def ad_carryover_by_channel(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return carryover.ad_carryover_by_channel(layers.delivered_base, layers.stg.marketing)


def daily_revenue_anomalies(spark: SparkSession, raw_folder: str) -> DataFrame:
    return correlation.daily_revenue_anomalies(Layers(spark, raw_folder).delivered_base)


# Finance and tax ------------------------------------------------------------------

def _vat_inputs(spark: SparkSession, raw_folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    raw = Layers(spark, raw_folder).raw
    return (staging.stg_order_items(raw.order_items, ids_as_strings=False), staging.stg_orders(raw.orders, ids_as_strings=False),
            staging.stg_customers(raw.customers, ids_as_strings=False))


def vat_by_country(spark: SparkSession, raw_folder: str) -> DataFrame:
    lines = finance.vat_by_country(*_vat_inputs(spark, raw_folder))
    return lines.withColumns({key: lines[key].cast("string") for key in ("item_id", "order_id")})


def vat_gap_by_country(spark: SparkSession, raw_folder: str) -> DataFrame:
    return finance.vat_gap_by_country(finance.vat_lines(*_vat_inputs(spark, raw_folder)))


def vat_return_quarterly(spark: SparkSession, raw_folder: str) -> DataFrame:
    raw = Layers(spark, raw_folder).raw
    return vat_return.vat_return_quarterly(raw.customers, raw.orders, raw.order_items)


def finance_kpis(spark: SparkSession, raw_folder: str) -> DataFrame:
    return finance.finance_kpis(Layers(spark, raw_folder).finance_mart)


def finance_kpis_rollup(spark: SparkSession, raw_folder: str) -> DataFrame:
    return finance.finance_kpis_rollup(Layers(spark, raw_folder).finance_mart)


def failure_rate_by_country(spark: SparkSession, raw_folder: str) -> DataFrame:
    stg = Layers(spark, raw_folder).stg
    return finance.failure_rate_by_country(stg.orders, stg.customers)


def failure_rate_by_country_month(spark: SparkSession, raw_folder: str) -> DataFrame:
    stg = Layers(spark, raw_folder).stg
    return finance.failure_rate_by_country(stg.orders, stg.customers, by_month=True).select(
        "country", "order_month", "orders", "failed_orders", "failure_rate")


def order_status_mix_monthly(spark: SparkSession, raw_folder: str) -> DataFrame:
    return finance.order_status_mix_monthly(Layers(spark, raw_folder).stg.orders)


def discount_code_performance(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return finance.discount_code_performance(layers.stg.orders, layers.financials)


# Products -------------------------------------------------------------------------

def product_category_margin(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return products.product_category_margin(layers.enriched, layers.stg.products)


def returns_rate_by_category(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return products.returns_rate_by_category(layers.enriched, layers.stg.products)


def top_products_by_category(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return products.top_products_by_category(layers.enriched, layers.stg.products)


def product_affinity_pairs(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return products.product_affinity_pairs(layers.stg.orders, layers.enriched)


def product_families(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return families.product_families(products.delivered_baskets(layers.stg.orders, layers.enriched))


# Marketing ------------------------------------------------------------------------

def roas_by_channel(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return marketing.roas_by_channel(layers.attribution_mart, layers.stg.marketing)


def roas_by_campaign(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return marketing.roas_by_campaign(layers.attribution_mart, layers.raw["campaign_spend"])


def campaign_performance(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return marketing.campaign_performance(layers.stg.web_sessions, layers.attribution_mart)


def device_conversion(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return marketing.device_conversion(layers.stg.web_sessions, layers.stg.orders, layers.financials)


def ad_channel_efficiency_monthly(spark: SparkSession, raw_folder: str) -> DataFrame:
    return marketing.ad_channel_efficiency_monthly(Layers(spark, raw_folder).stg.marketing)


def customer_acquisition_cost(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return marketing.customer_acquisition_cost(layers.raw.customers, layers.stg.marketing)


def multi_touch_attribution(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return marketing.multi_touch_attribution(layers.stg.orders, layers.stg.web_sessions, layers.financials)


def last_click_by_time(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return marketing.last_click_by_time(layers.orders_by_stored_ids, layers.raw.web_sessions,
                                        layers.financials_by_stored_ids)


def email_engagement_rates(spark: SparkSession, raw_folder: str) -> DataFrame:
    return email.email_engagement_rates(Layers(spark, raw_folder).stg.emails)


def email_attributed_revenue(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return email.email_attributed_revenue(layers.raw.email_engagement,
                                          cohorts.delivered_orders(layers.stg.orders), layers.financials)


def email_order_lift(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return email.email_order_lift(layers.stg.emails, cohorts.delivered_orders(layers.stg.orders), layers.financials)


def email_effect_matched(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Store each e-mail beside its comparison customer, and the mean effect per e-mail type."""
    layers = Layers(spark, raw_folder)
    matched = _stored(spark, "email_effect_matched", email_effect.email_effect_matched(
        layers.raw.email_engagement, layers.raw.customers, cohorts.delivered_orders(layers.orders_by_stored_ids)))
    _stored(spark, "mean_email_effect", email_effect.mean_email_effect(matched))
    return matched


# Data quality ---------------------------------------------------------------------

def tracking_anomalies(spark: SparkSession, raw_folder: str) -> DataFrame:
    return quality.tracking_anomalies(Layers(spark, raw_folder).stg.web_sessions)


def referential_integrity_report(spark: SparkSession, raw_folder: str) -> DataFrame:
    return quality.referential_integrity_report(Layers(spark, raw_folder).raw)


def duplicate_rows_report(spark: SparkSession, raw_folder: str) -> DataFrame:
    return quality.duplicate_rows_report(Layers(spark, raw_folder).raw, RAW_TABLES)


def quarantine_order_items(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Write the clean and quarantined order lines as tables; return the quarantined lines."""
    raw = Layers(spark, raw_folder).raw
    folder = job_folder(spark, "quality")
    return quality.quarantine_order_items(raw.order_items, raw.orders, raw.products,
                                          f"{folder}/order_items_clean", f"{folder}/order_items_quarantine")


def customer_version_conflicts(spark: SparkSession, raw_folder: str) -> DataFrame:
    return quality.customer_version_conflicts(Layers(spark, raw_folder).raw.customers)


# Customer lifecycle ---------------------------------------------------------------

def time_to_first_purchase(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return lifecycle.time_to_first_purchase(layers.raw.customers, cohorts.delivered_orders(layers.stg.orders))


def inter_order_gaps(spark: SparkSession, raw_folder: str) -> DataFrame:
    return lifecycle.inter_order_gaps(cohorts.delivered_orders(Layers(spark, raw_folder).stg.orders))


def monthly_active_customers(spark: SparkSession, raw_folder: str) -> DataFrame:
    return lifecycle.monthly_active_customers(cohorts.delivered_orders(Layers(spark, raw_folder).stg.orders))


def new_vs_returning_revenue(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return lifecycle.new_vs_returning_revenue(cohorts.delivered_orders(layers.stg.orders), layers.financials)


def repeat_purchase_curve(spark: SparkSession, raw_folder: str) -> DataFrame:
    return lifecycle.repeat_purchase_curve(cohorts.delivered_orders(Layers(spark, raw_folder).stg.orders))


def buyers_over_any_months(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Store a summary of each day's buyers and answer all spans of months from the summaries."""
    delivered = cohorts.delivered_orders(Layers(spark, raw_folder).stg.orders)
    return buyers.buyers_over_any_months(buyers.store_daily_buyers(delivered, f"{job_folder(spark, 'warehouse')}/daily_buyers"))


def customer_360(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    segments = rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(layers.delivered_base)))
    return lifecycle.customer_360(layers.raw.customers, layers.lifetime_value_mart, segments,
                                  layers.stg.web_sessions, layers.stg.emails)


# Distributions --------------------------------------------------------------------

def order_value_quartiles_by_country(spark: SparkSession, raw_folder: str) -> DataFrame:
    return distribution.order_value_quartiles_by_country(Layers(spark, raw_folder).finance_mart)


def approx_order_value_percentiles(spark: SparkSession, raw_folder: str) -> DataFrame:
    return distribution.approx_order_value_percentiles(Layers(spark, raw_folder).finance_mart)


def approx_daily_unique_visitors(spark: SparkSession, raw_folder: str) -> DataFrame:
    return distribution.approx_daily_unique_visitors(Layers(spark, raw_folder).stg.web_sessions)


# Multi-step jobs ------------------------------------------------------------------

def build_warehouse_layers(spark: SparkSession, raw_folder: str) -> DataFrame:
    return warehouse.build_warehouse_layers(spark, raw_folder, job_folder(spark, "warehouse"))


def clean_revenue_restatement(spark: SparkSession, raw_folder: str) -> DataFrame:
    return restatement.clean_revenue_restatement(spark, raw_folder, job_folder(spark, "restatement"))


def revenue_reconciliation(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Account for the difference between the raw order lines and each mart's revenue."""
    layers = Layers(spark, raw_folder)
    layers.override("int_orders_financial_aggregated", int_orders_financial_aggregated(spark, raw_folder))
    return reconciliation.revenue_reconciliation(
        layers.enriched_by_stored_ids, layers.orders_by_stored_ids, staging.stg_customers(layers.raw.customers, ids_as_strings=False),
        staging.stg_web_sessions(layers.raw.web_sessions, ids_as_strings=False),
        {mart: layers.model(mart) for mart in reconciliation.MART_REVENUE})


def publish_dashboard(spark: SparkSession, raw_folder: str) -> DataFrame:
    return dashboard.publish_dashboard(spark, raw_folder, job_folder(spark, "dashboard"))


def customer_analytics_run(spark: SparkSession, raw_folder: str) -> DataFrame:
    return analytics.customer_analytics_run(spark, raw_folder, job_folder(spark, "analytics"))


def rfm_csv_export(spark: SparkSession, raw_folder: str) -> DataFrame:
    return analytics.export_rfm_segments(rfm_segments(spark, raw_folder),
                                         f"{job_folder(spark, 'exports')}/rfm_segments_csv")


# Models ---------------------------------------------------------------------------

def _delivered_facts(layers: Layers) -> DataFrame:
    return (cohorts.delivered_orders(layers.stg.orders)
            .join(layers.financials.select("order_id", "order_revenue_ht_eur"), "order_id", "inner"))


def rfm_kmeans_clusters(spark: SparkSession, raw_folder: str) -> DataFrame:
    return models.rfm_kmeans_clusters(rfm_metrics(spark, raw_folder))


def churn_propensity_model(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return models.churn_propensity_model(layers.raw.customers, _delivered_facts(layers), layers.stg.web_sessions,
                                         layers.stg.emails)


def ltv_forecast(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return models.ltv_forecast(layers.raw.customers, _delivered_facts(layers), layers.stg.web_sessions,
                               layers.stg.emails)


def churn_model_evaluation(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return backtests.churn_model_evaluation(layers.raw.customers, cohorts.delivered_orders(layers.stg.orders),
                                            _delivered_facts(layers), layers.stg.web_sessions, layers.stg.emails)


def ltv_forecast_backtest(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return backtests.ltv_forecast_backtest(layers.raw.customers, _delivered_facts(layers), layers.stg.web_sessions,
                                           layers.stg.emails)


def product_recommendations(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    strength = models.purchase_strength(cohorts.delivered_orders(layers.stg.orders), layers.enriched,
                                        layers.stg.products)
    return models.product_recommendations(strength)


def markov_channel_attribution(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return models.markov_channel_attribution(layers.raw.web_sessions, layers.stg.orders, layers.financials)


def markov_channel_attribution_revenue(spark: SparkSession, raw_folder: str) -> DataFrame:
    return markov_channel_attribution(spark, raw_folder).select("utm_source", "removal_effect", "attributed_revenue_ht_eur")


def shapley_channel_attribution(spark: SparkSession, raw_folder: str) -> DataFrame:
    layers = Layers(spark, raw_folder)
    return coalitions.shapley_channel_attribution(layers.raw.web_sessions, layers.orders_by_stored_ids,
                                                  layers.financials_by_stored_ids)
