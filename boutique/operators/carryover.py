"""How long ad spend keeps working: decaying stocks of spend per channel, fitted to daily revenue.

All tables here have a row per day, or per day and channel, so their size is bounded by the calendar.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutique.operators.correlation import daily_spend, revenue_calendar


class Setting(NamedTuple):
    """Days until spend starts to work, share of the stock kept per day, and how the effect saturates."""

    delay: int
    decay: float
    power: float


SETTINGS = [Setting(*values) for values in product(
    (0, 1, 2), (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95), (0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0))]
# Searches start with one of these settings for all channels: those few that fit best.
SEARCHES = 6
STARTS = [setting for setting in SETTINGS if setting.decay in (0.0, 0.2, 0.4, 0.6, 0.8) and setting.power in (0.5, 1.0)]


def stocks(spend: np.ndarray, settings: list[Setting]) -> np.ndarray:
    """What is at work each day for one channel: a row per setting, a column per day."""
    delay, decay, power = (np.array(values) for values in zip(*settings, strict=True))
    stock = np.zeros((len(settings), len(spend)))
    kept = np.zeros(len(settings))
    for day in range(len(spend)):
        kept = kept * decay + np.where(delay <= day, spend[np.maximum(day - delay, 0)], 0.0)
        stock[:, day] = kept
    return stock ** power[:, None]


def nonnegative_fit(products: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Coefficients >= 0 with the least squared error, from the inner products of the columns with
    each other and with the target.  Columns join one by one while they lower the error."""
    fit, used = np.zeros(len(target)), np.zeros(len(target), dtype=bool)
    while True:
        gain = np.where(used, 0.0, target - products @ fit)
        if not len(gain) or gain.max() <= 1e-9 * (np.abs(target).max() + 1e-300):
            return fit
        used[gain.argmax()] = True
        while used.any():
            free = np.zeros(len(target))
            free[used] = np.linalg.lstsq(products[np.ix_(used, used)], target[used], rcond=None)[0]
            if (free[used] > 0).all():
                fit = free
                break
            # Go towards the free solution until the first coefficient reaches zero, and drop it.
            low = used & (free <= 0)
            step = np.min(fit[low] / np.maximum(fit[low] - free[low], 1e-300))
            fit = np.maximum(fit + step * (free - fit), 0.0)
            used &= ~(low & (fit <= 1e-12 * (fit.max() + 1e-300)))
            fit[~used] = 0.0
        else:
            return fit


def _search(revenue: np.ndarray, spend: np.ndarray, place: int) -> tuple[float, list[Setting], np.ndarray, np.ndarray]:
    """Squared error, settings, coefficients and summed effects: from the start that is at ``place`` by its fit,
    each channel in turn takes the setting that fits best beside the others."""
    days, each = len(revenue), len(SETTINGS)
    effects = np.vstack([stocks(channel, SETTINGS) for channel in spend])
    # Level and trend are free, so they are taken out of all series first.
    free = np.linalg.qr(np.column_stack([np.ones(days), np.arange(days)])[:, : max(1, min(2, days))])[0]
    left = effects - effects @ free @ free.T
    size = np.linalg.norm(left, axis=1)
    # A series that is only level and trend explains nothing more.
    size[size <= 1e-9 * np.linalg.norm(effects, axis=1)] = np.inf
    left = left / size[:, None]
    aim = revenue - free @ (free.T @ revenue)
    products, target = left @ left.T, left @ aim

    def error(rows: np.ndarray) -> tuple[float, np.ndarray]:
        inner = products[np.ix_(rows, rows)]
        fit = nonnegative_fit(inner, target[rows])
        return float(aim @ aim - 2 * fit @ target[rows] + fit @ inner @ fit), fit

    starts = [np.arange(len(spend)) * each + SETTINGS.index(start) for start in STARTS]
    chosen = sorted(starts, key=lambda rows: error(rows)[0])[place]
    best, fit = error(chosen)
    improved = True
    while improved:
        improved = False
        for channel in range(len(spend)):
            for row in range(channel * each, (channel + 1) * each):
                tried = chosen.copy()
                tried[channel] = row
                found, tried_fit = error(tried)
                if found < best * (1 - 1e-6):
                    best, fit, chosen, improved = found, tried_fit, tried, True
    return best, [SETTINGS[row % each] for row in chosen], fit / size[chosen], effects[chosen].sum(axis=1)


_FITTED = "start int, error double, channels array<struct<channel string, delay_days int, decay double, power double, " \
          "coefficient double, revenue_share double>>"


def ad_carryover_by_channel(base: DataFrame, stg_marketing: DataFrame) -> DataFrame:
    """Per ad channel: delay, decay and saturation of its spend's effect, and the share of revenue it explains.

    Revenue is fitted as level, trend and, for each channel, a coefficient times a power of its stock; a
    day's stock is the delayed spend plus what is kept of the day before.  Searches from several
    starts run side by side, and the best fit is returned.  Negative spend of a day counts as 0, and so
    does spend before the first sale.  Without sales there are no rows.
    """
    spend = daily_spend(stg_marketing, by_channel=True)
    rows = revenue_calendar(base).unionByName(spend, allowMissingColumns=True)
    dealt = rows.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(SEARCHES - 1))))

    def fit(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        sales = rows[rows["channel"].isna()].sort_values("date")
        spent = rows.dropna(subset=["channel"]).pivot(index="channel", columns="date", values="ad_spend_eur")
        if sales.empty or spent.empty:
            return pd.DataFrame({"start": [], "error": [], "channels": []})
        spent = spent.reindex(columns=sales["date"]).fillna(0.0).clip(lower=0.0)
        revenue = sales["revenue_ht"].to_numpy()
        error, settings, coefficients, totals = _search(revenue, spent.to_numpy(), key[0])
        whole = revenue.sum()
        channels = [{"channel": channel, "delay_days": setting.delay, "decay": setting.decay, "power": setting.power,
                     "coefficient": coefficient, "revenue_share": coefficient * total / whole if whole else None}
                    for channel, setting, coefficient, total in zip(spent.index, settings, coefficients, totals, strict=True)]
        return pd.DataFrame({"start": [key[0]], "error": [error], "channels": [channels]})

    fits = dealt.groupBy("start").applyInPandas(fit, _FITTED)
    return fits.agg(F.min_by("channels", F.struct("error", "start")).alias("channels")).select(F.inline("channels"))
