"""Backtests of the churn and value models: exact quality figures, and forecasts better than plain ones."""

from __future__ import annotations

import datetime

import pytest

from boutique import jobs
from boutique.operators.backtests import score_quality


def test_score_quality_equals_comparing_every_pair(spark):
    first, second = datetime.date(2024, 1, 1), datetime.date(2024, 4, 1)
    scores = {first: [(0.1, 0), (0.1, 1), (0.15, 0), (0.8, 1), (0.8, 1), (1.0, 0)], second: [(0.3, 1), (0.2, 1)]}
    df = spark.createDataFrame([(day, *pair) for day, pairs in scores.items() for pair in pairs],
                               "scoring_date date, score double, churned long")
    found = {r["scoring_date"]: r for r in score_quality(df).collect()}
    churned = [s for s, c in scores[first] if c]
    stayed = [s for s, c in scores[first] if not c]
    wins = sum((a > b) + (a == b) / 2 for a in churned for b in stayed)
    assert found[first]["auc"] == pytest.approx(wins / 9)
    # Bands 0.1-0.2, 0.8-0.9 and 0.9-1.0.
    assert found[first]["calibration_error"] == pytest.approx((abs(0.35 - 1) + abs(1.6 - 2) + 1.0) / 6)
    assert found[second]["auc"] is None and found[second]["churn_rate"] == 1


def test_churn_model_ranks_better_than_chance_at_every_date(spark, odd):
    rows = jobs.churn_model_evaluation(spark, odd).collect()
    assert len(rows) == 4
    for row in rows:
        assert row["auc"] > 0.6
        assert abs(row["mean_score"] - row["churn_rate"]) <= row["calibration_error"] + 1e-9 <= 0.15


def test_value_forecasts_beat_the_mean_value(spark, odd):
    found = jobs.ltv_forecast_backtest(spark, odd).toPandas()
    actual, forecast = found.actual_value_ht_eur, found.forecast_value_ht_eur
    assert found.customer_id.is_unique and forecast.notna().all()
    assert (actual - forecast).abs().mean() < (actual - actual.mean()).abs().mean()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.25)
