"""Careers cut into stretches of steady scoring or conceding.

The cuts minimise the squared distance of each innings from its stretch's rate,
weighted by balls, plus a price for every cut that grows with the career's own spread.
Each career is searched exactly, from its end, by dynamic programming; a career has
at most a few thousand innings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.batting import form_order

SHORTEST = 5  # innings of a stretch
PRICE = 3.0  # of a cut, times the variance and the log of the innings
LEAST_INNINGS = 10


def cuts(runs: np.ndarray, balls: np.ndarray, price: float = PRICE, shortest: int = SHORTEST) -> list[int]:
    """First innings of each stretch.  Equal totals: fewer stretches, then earlier cuts."""
    n = len(runs)
    r, b, q = (np.concatenate([[0.0], np.cumsum(x)]) for x in (runs, balls, runs**2 / balls))
    whole = q[n] - r[n] ** 2 / b[n]
    per_cut, slack = price * whole / (n - 1) * np.log(n), 1e-9 * max(q[n], 1.0)
    # best[i], count[i]: least total and its number of stretches from innings i on; following[i]: where its second stretch begins.
    best, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    best[n] = -per_cut
    for i in range(n - shortest, -1, -1):
        ends = np.arange(i + shortest, n + 1)
        total = q[ends] - q[i] - (r[ends] - r[i]) ** 2 / (b[ends] - b[i]) + per_cut + best[ends]
        near = np.flatnonzero(total <= total.min() + slack)
        pick = near[np.argmin(count[ends[near]])]
        best[i], count[i], following[i] = total[pick], count[ends[pick]] + 1, ends[pick]
    found = [0]
    while following[found[-1]] < n:
        found.append(int(following[found[-1]]))
    return found


def stretches(innings: DataFrame, role: str, tie_breakers: list[str]) -> DataFrame:
    """One row for each stretch of every id with at least ten innings.

    ``role`` is batter or bowler; bowlers' innings without a legal ball do not count."""
    runs, balls, scale = ("runs", "balls_faced", 100) if role == "batter" else ("runs_conceded", "balls_bowled", 6)
    id_col = f"{role}_id"
    order = Window.partitionBy(id_col).orderBy(*form_order(role, tie_breakers))
    rows = innings.filter(F.col(id_col).isNotNull() & (F.col(balls) > 0)).select(
        F.col(id_col).alias("player_id"), F.row_number().over(order).alias("place"), F.col("match_date").cast("date").alias("day"), F.col(runs).cast("long").alias("runs"), F.col(balls).cast("long").alias("balls")
    )

    def search(career: pd.DataFrame) -> pd.DataFrame:
        if len(career) < LEAST_INNINGS:
            return career.iloc[:0].assign(stretch=0)[["player_id", "stretch", "place"]]
        career = career.sort_values("place")
        found = cuts(career["runs"].to_numpy(float), career["balls"].to_numpy(float))
        stretch = np.searchsorted(found, np.arange(len(career)), "right")
        return pd.DataFrame({"player_id": career["player_id"], "stretch": stretch, "place": career["place"]})

    cut = rows.groupBy("player_id").applyInPandas(search, "player_id string, stretch int, place int")
    found = rows.join(cut, ["player_id", "place"]).groupBy("player_id", "stretch").agg(
        F.min_by("day", "place").alias("from_date"),
        F.max_by("day", "place").alias("to_date"),
        F.count("*").alias("innings"),
        F.sum("runs").alias("runs"),
        F.sum("balls").alias("balls"),
    )
    return found.select(F.lit(role).alias("entity_type"), "*", (F.lit(float(scale)) * F.col("runs") / F.col("balls")).alias("rate"))
