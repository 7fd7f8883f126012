"""Dismissal chances of batter-bowler pairs that allow for small samples.

Every pair is taken to have its own chance per ball, drawn from one beta distribution.
The distribution is fitted to all pairs; a pair's own balls then move its estimate away
from the common mean, the more the more there are.
"""

from __future__ import annotations

from math import lgamma

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST = 10_000.0  # largest sum of the two parameters
_lgamma = np.vectorize(lgamma, otypes=[float])


def fit_beta(successes: np.ndarray, failures: np.ndarray, trials: np.ndarray) -> tuple[float, float]:
    """Parameters that make the counts most likely.

    Entry i of each array tells how many pairs have more than i dismissals, balls
    without one, and balls: the likelihood needs no more."""

    def likelihood(mean: float, total: float) -> float:
        parts = ((successes, mean * total, 1), (failures, (1 - mean) * total, 1), (trials, total, -1))
        return sum(sign * float(count @ np.log(start + np.arange(len(count)))) for count, start, sign in parts)

    def highest(f, low: float, high: float) -> float:
        ratio = (5**0.5 - 1) / 2
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        fa, fb = f(a), f(b)
        for _ in range(60):
            if fa < fb:
                low, a, fa = a, b, fb
                b = low + ratio * (high - low)
                fb = f(b)
            else:
                high, b, fb = b, a, fa
                a = high - ratio * (high - low)
                fa = f(a)
        return (low + high) / 2

    def logistic(x: float) -> float:
        return 1 / (1 + np.exp(-x))

    def best_mean(log_total: float) -> float:
        return logistic(highest(lambda x: likelihood(logistic(x), np.exp(log_total)), -14.0, 14.0))

    log_total = highest(lambda x: likelihood(best_mean(x), np.exp(x)), np.log(1e-3), np.log(MOST))
    if likelihood(best_mean(np.log(MOST)), MOST) >= likelihood(best_mean(log_total), np.exp(log_total)):
        log_total = np.log(MOST)
    mean, total = best_mean(log_total), float(np.exp(log_total))
    return mean * total, (1 - mean) * total


def beta_share(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of a beta distribution below ``x``, by its continued fraction."""
    swap = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(swap, 1 - x, x), np.where(swap, b, a), np.where(swap, a, b)
    front = np.exp(_lgamma(a + b) - _lgamma(a) - _lgamma(b) + a * np.log(x) + b * np.log1p(-x)) / a
    c, d = np.ones_like(x), 1 / (1 - (a + b) * x / (a + 1))
    value = d.copy()
    for m in range(1, 300):
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 / (1 + step * d), 1 + step / c
            value *= c * d
    return np.where(swap, 1 - front * value, front * value)


def beta_quantile(share: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where ``share`` of a beta distribution lies below; halving in log-odds, so small values are exact too."""
    low, high = np.full(len(a), -700.0), np.full(len(a), 30.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = beta_share(1 / (1 + np.exp(-middle)), a, b) < share
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return 1 / (1 + np.exp(-low))


def dismissal_estimates(silver: DataFrame) -> DataFrame:
    """One row for each pair of ids on legal balls: raw rate, estimate, and the 5% and 95% points of its chance.

    The last three are null if no ball, or every ball, of the table is a dismissal."""
    pairs = silver.filter("is_legal and batter_id is not null and bowler_id is not null").groupBy("batter_id", "bowler_id")
    pairs = pairs.agg(F.count("*").alias("balls"), F.count_if("is_bowler_wicket").alias("dismissals"))
    kinds = pairs.groupBy("balls", "dismissals").agg(F.count("*").alias("pairs"))
    # Equal counts give equal estimates, and there are few different counts: at most the balls of the longest duel, squared.
    known = kinds.toPandas()
    n, k, weight = (known[c].to_numpy() for c in ("balls", "dismissals", "pairs"))

    def more_than(values: np.ndarray) -> np.ndarray:
        return np.cumsum(np.bincount(values, weight, 1)[::-1])[::-1][1:] if len(values) else np.zeros(0)

    if (weight @ k) and (weight @ (n - k)):
        a, b = fit_beta(more_than(k), more_than(n - k), more_than(n))
        known = known.assign(estimate=(a + k) / (a + b + n), low=beta_quantile(0.05, a + k, b + n - k), high=beta_quantile(0.95, a + k, b + n - k))
    else:
        known = known.assign(estimate=None, low=None, high=None)
    columns = ["balls", "dismissals", "estimate", "low", "high"]
    table = silver.sparkSession.createDataFrame(known[columns].astype(object).values.tolist(), "balls long, dismissals long, estimate double, low double, high double")
    found = pairs.join(table, ["balls", "dismissals"])
    return found.select("batter_id", "bowler_id", "balls", "dismissals", (F.col("dismissals") / F.col("balls")).alias("raw_rate"), "estimate", "low", "high")
