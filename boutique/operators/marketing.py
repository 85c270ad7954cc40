"""Marketing attribution and ad-spend analyses.

The attribution mart looks up the session named on each order.  About 40% of
orders name no session; those rows skip the session join instead of piling into
one shuffle partition under a NULL key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from boutique.functions.carrying import carry_forward
from boutique.functions.columns import month_start, normalised_channel, ratio
from boutique.functions.joins import left_join_nullable_key

# Defaults for an order whose session is missing or has no UTM tags.
DEFAULT_UTM_SOURCE = "organic/direct"
DEFAULT_UTM_MEDIUM = "none"
DEFAULT_UTM_CAMPAIGN = "none"


def with_default_utm(df: DataFrame) -> DataFrame:
    """Replace NULL utm_source, utm_medium, utm_campaign by their defaults."""
    return df.withColumns({
        "utm_source": F.coalesce(F.col("utm_source"), F.lit(DEFAULT_UTM_SOURCE)),
        "utm_medium": F.coalesce(F.col("utm_medium"), F.lit(DEFAULT_UTM_MEDIUM)),
        "utm_campaign": F.coalesce(F.col("utm_campaign"), F.lit(DEFAULT_UTM_CAMPAIGN)),
    })


def mart_marketing_attribution(stg_orders: DataFrame, stg_web_sessions: DataFrame,
                               financials: DataFrame) -> DataFrame:
    """Per order: UTM tags of the session named on the order, with net revenue and margin.

    Orders left-join sessions on session_id (repeated session ids multiply rows), then
    inner-join their financials.  All statuses; orders of unknown customers included.  The
    inputs may carry their ids as stored integers; the order id is a string in the output.
    """
    orders = stg_orders.select("order_id", "session_id", "order_date", "discount_code")
    sessions = stg_web_sessions.select("session_id", "utm_source", "utm_medium", "utm_campaign", "device")
    tagged = left_join_nullable_key(orders, sessions, "session_id")
    return with_default_utm(
        tagged.join(financials.select("order_id", "order_revenue_ht_eur", "order_net_margin_eur"),
                    "order_id", "inner")
    ).select(F.col("order_id").cast("string").alias("order_id"), "order_date", "utm_source", "utm_medium",
             "utm_campaign", "device", "order_revenue_ht_eur", "order_net_margin_eur", "discount_code")


# Spend channel names (trimmed, lower-cased) mapped to the UTM source that tags their clicks.
SPEND_TO_UTM_SOURCE = {
    "facebook ads": "facebook_ads",
    "google ads": "google_ads",
    "tiktok ads": "tiktok_ads",
    "bing ads": "bing",
}


def _mapped_channel(channel, mapping: dict[str, str]):
    name = normalised_channel(channel)
    mapped = F.create_map(*[F.lit(v) for kv in mapping.items() for v in kv])
    return F.coalesce(mapped[name], name)


def roas_by_channel(attribution_mart: DataFrame, stg_marketing: DataFrame,
                    channel_map: dict[str, str] | None = None) -> DataFrame:
    """Return on ad spend per UTM source: attributed net revenue / ad spend.

    Each side is aggregated before the (full outer) join, so the join sees one row per
    channel on each side.  Spend channels are trimmed, lower-cased and mapped to UTM
    sources; unmapped channels keep their normalised name.
    """
    mapping = SPEND_TO_UTM_SOURCE if channel_map is None else channel_map
    revenue = (attribution_mart.groupBy("utm_source")
               .agg(F.sum("order_revenue_ht_eur").alias("_revenue")))
    spend = (stg_marketing.groupBy(_mapped_channel(F.col("channel"), mapping).alias("utm_source"))
             .agg(F.sum("ad_spend_eur").alias("ad_spend_eur")))
    return (revenue.join(spend, "utm_source", "full_outer")
            .select("utm_source",
                    F.coalesce(F.col("_revenue"), F.lit(0.0)).alias("attributed_revenue_ht_eur"),
                    "ad_spend_eur")
            .withColumn("roas", ratio("attributed_revenue_ht_eur", "ad_spend_eur")))


def roas_by_campaign(attribution_mart: DataFrame, campaign_spend: DataFrame,
                     channel_map: dict[str, str] | None = None) -> DataFrame:
    """Return on ad spend per UTM source and campaign: attributed net revenue / what the campaign cost.

    Campaigns match in any case; spend that names no campaign belongs to the default campaign of
    its channel.  A campaign found on one side only has no orders, or no spend.
    """
    mapping = SPEND_TO_UTM_SOURCE if channel_map is None else channel_map
    keys = ["utm_source", "utm_campaign"]
    revenue = attribution_mart.groupBy(*keys).agg(F.countDistinct("order_id").alias("_orders"),
                                                  F.sum("order_revenue_ht_eur").alias("_revenue"))
    campaign = F.coalesce(F.lower("campaign"), F.lit(DEFAULT_UTM_CAMPAIGN))
    spend = (campaign_spend.groupBy(_mapped_channel(F.col("channel"), mapping).alias("utm_source"),
                                    campaign.alias("utm_campaign"))
             .agg(F.sum("ad_spend").alias("ad_spend_eur")))
    return (revenue.join(spend, keys, "full_outer")
            .select(*keys,
                    F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("attributed_orders"),
                    F.coalesce(F.col("_revenue"), F.lit(0.0)).alias("attributed_revenue_ht_eur"),
                    "ad_spend_eur")
            .withColumn("roas", ratio("attributed_revenue_ht_eur", "ad_spend_eur")))


UTM_KEYS = ["utm_source", "utm_medium", "utm_campaign"]


def campaign_performance(stg_web_sessions: DataFrame, attribution_mart: DataFrame) -> DataFrame:
    """Sessions, attributed orders and net revenue per (utm_source, utm_medium, utm_campaign)."""
    sessions = (with_default_utm(stg_web_sessions).groupBy(*UTM_KEYS)
                .agg(F.count(F.lit(1)).alias("sessions")))
    orders = (attribution_mart.groupBy(*UTM_KEYS)
              .agg(F.countDistinct("order_id").alias("orders"),
                   F.sum("order_revenue_ht_eur").alias("revenue_ht_eur")))
    return (sessions.join(orders, UTM_KEYS, "full_outer")
            .select(*UTM_KEYS,
                    F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
                    F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
                    F.coalesce(F.col("revenue_ht_eur"), F.lit(0.0)).alias("revenue_ht_eur"))
            .withColumn("orders_per_session", ratio("orders", "sessions")))


def device_conversion(stg_web_sessions: DataFrame, stg_orders: DataFrame, financials: DataFrame) -> DataFrame:
    """Sessions, converting sessions, conversion rate and attributed net revenue per device.

    A session converts when at least one order names it.  Revenue is that of the
    attribution rows whose order matched a session, credited to the session's device.
    """
    sessions = stg_web_sessions.select("session_id", "device")
    ordered = stg_orders.where(F.col("session_id").isNotNull()).select("session_id").distinct() \
        .withColumn("_converted", F.lit(True))
    flagged = left_join_nullable_key(sessions, ordered, "session_id")
    traffic = (flagged.groupBy("device")
               .agg(F.count(F.lit(1)).alias("sessions"),
                    F.countDistinct("session_id").alias("distinct_sessions"),
                    F.countDistinct(F.when(F.col("_converted"), F.col("session_id"))).alias("converting_sessions")))
    revenue = (stg_orders.select("order_id", "session_id")
               .join(sessions, "session_id", "inner")
               .join(financials.select("order_id", "order_revenue_ht_eur"), "order_id", "inner")
               .groupBy("device").agg(F.sum("order_revenue_ht_eur").alias("_revenue")))
    joined = traffic.join(revenue, traffic["device"].eqNullSafe(revenue["device"]), "left")
    return joined.select(
        traffic["device"], "sessions", "distinct_sessions", "converting_sessions",
        ratio("converting_sessions", "distinct_sessions").alias("conversion_rate"),
        F.coalesce(F.col("_revenue"), F.lit(0.0)).alias("attributed_revenue_ht_eur"))


def ad_channel_efficiency_monthly(stg_marketing: DataFrame) -> DataFrame:
    """Monthly spend, impressions, clicks, CTR, CPC and CPM per normalised ad channel."""
    monthly = (stg_marketing.groupBy(normalised_channel("channel").alias("channel"),
                                     month_start("date").alias("month"))
               .agg(F.coalesce(F.sum("ad_spend_eur"), F.lit(0.0)).alias("ad_spend_eur"),
                    F.coalesce(F.sum("impressions"), F.lit(0)).cast("long").alias("impressions"),
                    F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks")))
    return monthly.select(
        "channel", "month", "ad_spend_eur", "impressions", "clicks",
        ratio("clicks", "impressions").alias("ctr"),
        ratio("ad_spend_eur", "clicks").alias("cpc"),
        ratio(F.col("ad_spend_eur") * 1000, "impressions").alias("cpm"))


def channel_key(c):
    """Channel name trimmed, lower-cased, spaces as '_': 'Facebook Ads' and 'facebook_ads' meet."""
    return F.regexp_replace(normalised_channel(c), " ", "_")


def customer_acquisition_cost(customers: DataFrame, stg_marketing: DataFrame) -> DataFrame:
    """New customers per (acquisition channel, signup month) beside the channel's spend that month,
    and the spend per new customer."""
    new = (customers.where(F.col("first_acquisition_channel").isNotNull() & F.col("signup_date").isNotNull())
           .groupBy(channel_key(F.col("first_acquisition_channel")).alias("channel"),
                    month_start("signup_date").alias("month"))
           .agg(F.countDistinct("id").alias("new_customers")))
    spend = (stg_marketing.groupBy(channel_key(F.col("channel")).alias("channel"),
                                   month_start("date").alias("month"))
             .agg(F.sum("ad_spend_eur").alias("ad_spend_eur")))
    return (new.join(spend, ["channel", "month"], "full_outer")
            .select("channel", "month",
                    F.coalesce(F.col("new_customers"), F.lit(0)).cast("long").alias("new_customers"),
                    "ad_spend_eur")
            .withColumn("cac_eur", ratio("ad_spend_eur", "new_customers")))


# Width in days of the date buckets used to match sessions to the orders they precede.
DATE_BUCKET_DAYS = 8


def _date_bucket(day):
    return F.floor(F.datediff(day, F.lit("1970-01-01")) / DATE_BUCKET_DAYS).cast("long")


def multi_touch_attribution(stg_orders: DataFrame, stg_web_sessions: DataFrame, financials: DataFrame,
                            lookback_days: int = 30) -> DataFrame:
    """Each order's net revenue split equally over the customer's sessions in the ``lookback_days``
    days up to the order date; an order without such a session keeps one untouched row.

    The date-range join is an equi-join on (customer, date bucket): each order is expanded to
    the few 8-day buckets its look-back window overlaps and meets the sessions of those
    buckets, then the exact range is applied.  A customer with many orders and sessions (the
    guest account) thus only pairs rows that are at most a few days outside the range.  One more
    row per order, in a bucket that no session has, stays unmatched; it is the order's result if
    nothing else is.
    """
    orders = (stg_orders.select("order_id", "customer_id", "order_date").distinct()
              .join(financials.select("order_id", "order_revenue_ht_eur"), "order_id", "inner"))
    touches = (stg_web_sessions.where(F.col("session_id").isNotNull() & F.col("customer_id").isNotNull())
               .select("customer_id", "session_id", "session_date", *UTM_KEYS).distinct()
               .withColumn("_bucket", _date_bucket(F.col("session_date"))))
    first_day = F.date_sub(F.col("order_date"), lookback_days)
    # Hashed, so that the extra rows of one customer spread over all tasks.
    own_bucket = F.lit(-1_000_000) - F.pmod(F.xxhash64("order_id"), F.lit(100_000))
    window_buckets = F.coalesce(F.sequence(_date_bucket(first_day), _date_bucket(F.col("order_date"))),
                                F.array().cast("array<bigint>"))
    bucketed = orders.withColumn("_bucket", F.explode(F.concat(window_buckets, F.array(own_bucket))))
    matched = (bucketed.join(touches, ["customer_id", "_bucket"], "left")
               .where((F.col("_bucket") <= -1_000_000) | F.col("session_date").between(first_day, F.col("order_date"))))
    counted = matched.withColumn("_touches", F.count("session_id").over(Window.partitionBy("order_id")))
    return (with_default_utm(counted.where(F.col("session_id").isNotNull() | (F.col("_touches") == 0)))
            .withColumn("weight", F.lit(1.0) / F.greatest("_touches", F.lit(1)))
            .select("order_id", "session_id", "session_date", *UTM_KEYS, "weight",
                    (F.col("weight") * F.col("order_revenue_ht_eur")).alias("credited_revenue_ht_eur")))


def last_click_by_time(orders: DataFrame, web_sessions: DataFrame, financials: DataFrame) -> DataFrame:
    """Per order: its customer's latest visit up to the end of the order date, however old, with net revenue.

    ``orders`` are staged, ``web_sessions`` is the raw table, whose visits carry their time of day; both and
    ``financials`` hold ids in their stored type.  The session named on the order plays no part.  Of visits at
    the same instant the greatest session id counts, then the first UTM tags.  An order without a
    customer, a date or an earlier visit has the default UTM tags and no session.
    """
    visits = (web_sessions.where(F.col("session_id").isNotNull() & F.col("customer_id").isNotNull())
              .select("customer_id", F.col("date").alias("_time"),
                      F.struct("session_id", F.to_date("date").alias("session_date"),
                               *[F.lower(c).alias(c) for c in UTM_KEYS]).alias("_visit")))
    placed = (orders.select("order_id", "customer_id", "order_date").distinct()
              .join(financials.select("order_id", "order_revenue_ht_eur"), "order_id")
              .withColumn("_time", F.date_add("order_date", 1).cast("timestamp_ntz")))
    # At midnight after the order date the order comes first.  The best of several visits comes last.
    order = [F.col("_time").asc_nulls_first(), F.col("_visit").isNotNull().asc(), F.col("_visit.session_id").asc(),
             *[F.col(f"_visit.{c}").desc_nulls_first() for c in UTM_KEYS], F.col("order_id").asc()]
    sequence = placed.unionByName(visits, allowMissingColumns=True)
    clicked = carry_forward(sequence, "customer_id", order, "_visit", "_click").where(F.col("order_id").isNotNull())
    return with_default_utm(clicked.select("order_id", "order_date", "_click.*", "order_revenue_ht_eur")).select(
        F.col("order_id").cast("string"), "order_date", F.col("session_id").cast("string"), "session_date", *UTM_KEYS,
        "order_revenue_ht_eur")
