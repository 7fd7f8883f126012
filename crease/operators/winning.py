"""The chance of winning before and after every ball, and what players added to it.

Coming balls are drawn from what happened in the same phase of all matches.  The
chances then follow by backward induction over balls left, wickets left and runs: first
for a chase, then for the innings that sets its target.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.config import MIDDLE_LAST_OVER, PHASES, POWERPLAY_LAST_OVER

BALLS, WICKETS = 120, 10
_MORE = 720  # runs above the highest total that the tables cover; such chases are never won

Outcomes = dict[tuple[bool, int, bool], float]  # (legal, runs, wicket): share of balls


def phase_of(balls_left: int, balls: int = BALLS) -> str:
    over = (balls - balls_left) // 6
    return PHASES[0] if over <= POWERPLAY_LAST_OVER else PHASES[1] if over <= MIDDLE_LAST_OVER else PHASES[2]


def _induce(ends: np.ndarray, phases: dict[str, Outcomes], shifted: Callable[[np.ndarray, int], np.ndarray], balls: int, wickets: int) -> np.ndarray:
    """Values [balls left, wickets left, runs], from their values ``ends`` at the end of an innings."""
    value = np.tile(ends, (balls + 1, wickets + 1, 1))
    for left in range(1, balls + 1):
        outcomes = phases.get(phase_of(left, balls))
        if not outcomes:
            continue

        def drawn(from_table: np.ndarray, legal: bool) -> np.ndarray:
            total = np.zeros_like(from_table[1:])
            for (is_legal, runs, wicket), share in outcomes.items():
                if is_legal == legal:
                    total += share * shifted(from_table[:-1] if wicket else from_table[1:], runs)
            return total

        known, now = drawn(value[left - 1], True), value[left]
        while True:  # wides and no-balls leave the balls left as they are, so the values feed on themselves
            new = known + drawn(now, False)
            settled = np.abs(new - now[1:]).max() < 1e-13
            now[1:] = new
            if settled:
                break
    return value


def chances(phases: dict[str, Outcomes], highest: int, balls: int = BALLS, wickets: int = WICKETS) -> tuple[np.ndarray, np.ndarray]:
    """Chance of the batting side: [balls, wickets, runs so far] in the first innings, [balls, wickets, runs needed] in a chase."""
    needed = np.zeros(highest + 2)
    needed[:2] = 1.0, 0.5  # one run short is a tie

    def fewer(table: np.ndarray, runs: int) -> np.ndarray:
        return np.concatenate([np.repeat(table[:, :1], min(runs, table.shape[1]), axis=1), table[:, : table.shape[1] - runs]], axis=1) if runs else table

    def more(table: np.ndarray, runs: int) -> np.ndarray:
        return np.concatenate([table[:, runs:], np.repeat(table[:, -1:], min(runs, table.shape[1]), axis=1)], axis=1) if runs else table

    chase = _induce(needed, phases, fewer, balls, wickets)
    return _induce(1 - chase[balls, wickets, 1:], phases, more, balls, wickets), chase


def win_impact(silver: DataFrame) -> DataFrame:
    """(entity_type, player_id, balls, impact): the summed change of the winning chance on each player's balls.

    Left out are rain-shortened matches, matches without a first innings, and matches
    with two rows for one ball."""
    balls = silver.filter("not is_dl_match and innings_number in (0, 1)").select(
        "match_id", "innings_number", "over_number", "ball_index", "batter_id", "bowler_id", "is_legal", F.coalesce("runs_total", F.lit(0)).alias("runs"), "is_wicket", "phase"
    )
    places = balls.groupBy("match_id", "innings_number", "over_number", "ball_index").agg(F.count("*").alias("n"), F.sum("runs").alias("runs"))
    first = F.col("innings_number") == 0
    matches = places.groupBy("match_id").agg(F.max("n").alias("n"), F.count_if(first).alias("firsts"), F.sum(F.when(first, F.col("runs"))).alias("total"))
    matches = matches.filter("n = 1 and firsts > 0").select("match_id", "total")
    balls = balls.join(matches, "match_id")

    counts = balls.filter("is_legal or runs > 0 or is_wicket").groupBy("phase", "is_legal", "runs", "is_wicket").count().collect()
    phases: dict[str, Outcomes] = {}
    for r in counts:
        phases.setdefault(r["phase"], {})[r["is_legal"], r["runs"], r["is_wicket"]] = r["count"]
    phases = {p: {o: n / sum(found.values()) for o, n in found.items()} for p, found in phases.items()}
    scored = balls.groupBy("match_id", "innings_number").agg(F.sum("runs").alias("runs")).agg(F.max("runs")).first()[0] or 0
    tables = silver.sparkSession.sparkContext.broadcast(chances(phases, scored + _MORE))

    @F.pandas_udf("double")
    def chance(innings: pd.Series, left: pd.Series, wickets: pd.Series, runs: pd.Series) -> pd.Series:
        first, chase = tables.value
        left, wickets, runs = left.clip(0).to_numpy(), wickets.clip(0).to_numpy(), runs.clip(0).to_numpy()
        setting = first[left, wickets, np.minimum(runs, first.shape[2] - 1)]
        return pd.Series(np.where(innings == 0, setting, chase[left, wickets, np.minimum(runs, chase.shape[2] - 1)]))

    so_far = Window.partitionBy("match_id", "innings_number").orderBy("over_number", "ball_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    legal, out = F.col("is_legal").cast("int"), F.col("is_wicket").cast("int")
    after = balls.select("*", (BALLS - F.sum(legal).over(so_far)).alias("left"), (WICKETS - F.sum(out).over(so_far)).alias("wickets"), F.sum("runs").over(so_far).alias("score"))

    def at(left, wickets, score):
        return chance("innings_number", left, wickets, F.when(F.col("innings_number") == 0, score).otherwise(F.col("total") + 1 - score))

    change = at(F.col("left"), F.col("wickets"), F.col("score")) - at(F.col("left") + legal, F.col("wickets") + out, F.col("score") - F.col("runs"))
    changes = after.select("batter_id", "bowler_id", change.alias("change"))
    sides = F.inline(F.array(
        F.struct(F.lit("batter").alias("entity_type"), F.col("batter_id").alias("player_id"), F.col("change")),
        F.struct(F.lit("bowler").alias("entity_type"), F.col("bowler_id").alias("player_id"), (-F.col("change")).alias("change")),
    ))
    rows = changes.select(sides).filter("player_id is not null")
    return rows.groupBy("entity_type", "player_id").agg(F.count("*").alias("balls"), F.sum("change").alias("impact"))
