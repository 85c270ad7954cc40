"""How well the churn and value models would have predicted customers' behaviour at past dates.

Every prediction rests on rows dated before its own date.  The scores of all dates are ranked
together across the cluster, so no task or driver holds the customers of one date.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutique.functions.columns import ratio
from boutique.functions.ranking import prefix_sums
from boutique.operators.models import FEATURES, SEED, customer_features

SCORING_DATES = tuple(datetime.date(2024, month, 1) for month in (1, 4, 7, 10))
VALUE_CUTOFF = datetime.date(2024, 1, 1)
# Score given where there is no past outcome to learn from.
NO_EXPERIENCE = 0.5


def _features_at(customers, facts, sessions, emails, day: datetime.date) -> DataFrame:
    """Features of the customers known before ``day``, on a log scale: most are counts or amounts with long tails."""
    features = customer_features(customers, facts, sessions, emails, day, known_only=True)
    return features.select("customer_id", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(c) for c in FEATURES])


def _with_churn(features: DataFrame, delivered: DataFrame, day: datetime.date, horizon_days: int) -> DataFrame:
    """Add ``label``: 1 for a customer without a delivered order in the ``horizon_days`` days from ``day``."""
    end = day + datetime.timedelta(days=horizon_days)
    buyers = (delivered.where((F.col("order_date") >= F.lit(day)) & (F.col("order_date") < F.lit(end)))
              .select("customer_id").distinct().withColumn("_bought", F.lit(True)))
    return (features.join(buyers, "customer_id", "left")
            .withColumn("label", F.col("_bought").isNull().cast("double")).drop("_bought"))


def churn_scores(customers, delivered, facts, sessions, emails, day: datetime.date, horizon_days: int = 90) -> DataFrame:
    """Churn probability at ``day`` of every customer known by then, and whether they did churn.

    The model learns from the ``horizon_days`` days that end the day before ``day``.
    """
    past = day - datetime.timedelta(days=horizon_days)
    train = _with_churn(_features_at(customers, facts, sessions, emails, past), delivered, past, horizon_days)
    train = train.checkpoint()
    known = _with_churn(_features_at(customers, facts, sessions, emails, day), delivered, day, horizon_days)
    if train.isEmpty():
        scored = known.withColumn("score", F.lit(NO_EXPERIENCE))
    else:
        pipeline = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True),
            LogisticRegression(featuresCol="_features", probabilityCol="_probability", regParam=0.001),
        ])
        scored = pipeline.fit(train).transform(known).withColumn("score", vector_to_array("_probability")[1])
    return scored.select(F.lit(day).alias("scoring_date"), "score", F.col("label").cast("long").alias("churned"))


def score_quality(scores: DataFrame, bands: int = 10) -> DataFrame:
    """Per scoring date: churn rate, mean score, AUC (ties count half) and calibration error over
    equal-width score bands, weighted by customers.  AUC is NULL where nobody or everybody churned."""
    values = scores.groupBy("scoring_date", "score").agg(
        F.sum("churned").alias("_churned"), F.sum(1 - F.col("churned")).alias("_stayed"))
    # _before counts those who stayed with a lower score, plus all who stayed at earlier dates.
    values, _, _ = prefix_sums(values, ["scoring_date", "score"], "_stayed", out="_before")
    band = F.least(F.floor(F.col("score") * bands), F.lit(bands - 1))
    banded = values.groupBy("scoring_date", band.alias("_band")).agg(
        F.sum("_churned").alias("_churned"), F.sum("_stayed").alias("_stayed"), F.min("_before").alias("_earlier"),
        F.sum(F.col("score") * (F.col("_churned") + F.col("_stayed"))).alias("_scores"),
        F.sum(F.col("_churned") * (F.col("_before") + F.col("_stayed") / 2)).alias("_wins"))
    churned, stayed = F.sum("_churned"), F.sum("_stayed")
    return (banded.groupBy("scoring_date")
            .agg((churned + stayed).alias("customers"), churned.alias("churned"), stayed.alias("_stayed"),
                 F.sum("_scores").alias("_scores"), F.sum(F.abs(F.col("_scores") - F.col("_churned"))).alias("_errors"),
                 (F.sum("_wins") - F.min("_earlier") * churned).alias("_wins"))
            .select("scoring_date", "customers", "churned", ratio("churned", "customers").alias("churn_rate"),
                    ratio("_scores", "customers").alias("mean_score"),
                    ratio("_wins", F.col("churned") * F.col("_stayed")).alias("auc"),
                    ratio("_errors", "customers").alias("calibration_error")))


def churn_model_evaluation(customers, delivered, facts, sessions, emails,
                           dates: tuple[datetime.date, ...] = SCORING_DATES) -> DataFrame:
    """Quality of the churn model at each scoring date; a date without customers has zero counts."""
    scores = reduce(DataFrame.unionByName,
                    [churn_scores(customers, delivered, facts, sessions, emails, day) for day in dates])
    asked = customers.sparkSession.createDataFrame([(day,) for day in dates], "scoring_date date")
    return asked.join(score_quality(scores), "scoring_date", "left").fillna(0, ["customers", "churned"])


def ltv_forecast_backtest(customers, facts, sessions, emails, cutoff: datetime.date = VALUE_CUTOFF,
                          days: int = 366, folds: int = 3) -> DataFrame:
    """Each customer's net value in the ``days`` days from ``cutoff`` beside a forecast of it.

    Customers are split into folds by a hash of their id; each fold is forecast by a model that
    learned from the other folds.
    """
    end = cutoff + datetime.timedelta(days=days)
    value = (facts.where((F.col("order_date") >= F.lit(cutoff)) & (F.col("order_date") < F.lit(end)))
             .groupBy("customer_id").agg(F.sum("order_revenue_ht_eur").alias("_value")))
    known = (_features_at(customers, facts, sessions, emails, cutoff).join(value, "customer_id", "left")
             .withColumn("actual_value_ht_eur", F.coalesce(F.col("_value"), F.lit(0.0)))
             .withColumn("_fold", F.pmod(F.xxhash64("customer_id"), F.lit(folds))).drop("_value").checkpoint())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_features"),
        GBTRegressor(featuresCol="_features", labelCol="actual_value_ht_eur", predictionCol="_forecast",
                     maxIter=20, maxDepth=4, seed=SEED),
    ])
    forecasts = []
    for fold in range(folds):
        others, own = known.where(F.col("_fold") != fold), known.where(F.col("_fold") == fold)
        forecasts.append(own.withColumn("_forecast", F.lit(0.0)) if others.isEmpty()
                         else pipeline.fit(others).transform(own).drop("_features"))
    return reduce(DataFrame.unionByName, forecasts).select(
        "customer_id", "actual_value_ht_eur", F.greatest("_forecast", F.lit(0.0)).alias("forecast_value_ht_eur"))
