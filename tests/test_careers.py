"""Career totals on many days against the career step run for each day.  Innings are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease.config import Thresholds
from crease.operators import backtest, batting, careers

DAY = dt.date(2024, 8, 1)


def innings(spark, rows):
    """Batter innings from (name, id, match, innings, date, runs, balls, since, until)."""
    schema = "batter string, batter_id string, match_id string, innings_number int, match_date date, runs bigint, balls_faced bigint, since date, until date"
    made = {"dot_balls": F.lit(1), "boundaries": F.lit(0), "fours": F.lit(0), "sixes": F.lit(0), "dismissal_balls": F.lit(1), "is_out": F.lit(1)}
    rates = {"strike_rate": F.round(100 * F.col("runs") / F.col("balls_faced"), 2), "dot_pct": F.round(100 / F.col("balls_faced"), 2), "boundary_pct": F.lit(0.0)}
    return spark.createDataFrame(rows, schema).withColumns(made | rates | {c: F.lit("x") for c in batting.TIE_BREAKERS})


def test_totals_follow_innings_that_come_and_go(spark):
    d = [DAY + dt.timedelta(i) for i in range(4)]
    rows = [("A", "a", "m1", 0, DAY, 10, 7, None, d[1]), ("A", "a", "m1", 1, DAY, 3, 9, None, d[1]), ("A", "a", "m1", 0, DAY, 20, 7, d[1], d[3])]
    rows += [("A", "a", f"n{i}", 0, DAY, i, 11, None, None) for i in range(3)] + [("A", None, "m1", 0, DAY, 5, 5, d[1], None), ("B", "b", "m2", 0, DAY, 1, 1, d[2], None)]
    state, t = innings(spark, rows), Thresholds(min_batter_innings=1)
    looks = spark.createDataFrame([("A", "a", d[2])], "batter string, batter_id string, day date")
    columns = ["batter", "batter_id", "matches", "innings", "runs", "balls_faced", "dismissals", "strike_rate", F.round("career_avg_sr", 8), F.round("career_stddev_sr", 8)]
    got = batting.career_rates(careers.totals_on_days(state, batting, looks), t).select("day", *columns).collect()
    for day in [None, *d[1:]]:
        at = F.lit(day or DAY)
        valid = state.where((F.col("since").isNull() | (F.col("since") <= at)) & (F.col("until").isNull() | (F.col("until") > at)))
        expected = {tuple(r) for r in batting.career_core(valid, t).select(*columns).collect()}
        mine = {tuple(r)[1:] for r in got if r["day"] == day}
        assert mine and mine <= expected
    assert sorted(str(r["day"]) for r in got if r["batter_id"] == "a") == ["2024-08-02", "2024-08-03", "2024-08-04", "None"]


def test_replay_deals_an_innings_to_few_months(spark, monkeypatch):
    """One innings a month for ten years: each is among the last ten innings at ten month ends, not at all later ones."""
    months = [dt.date(2010 + i // 12, i % 12 + 1, 5) for i in range(120)]
    state = innings(spark, [("A", "a", f"m{i}", 0, day, i % 50, 20, None, None) for i, day in enumerate(months)])
    dealt = []
    totals = batting.recent_totals
    monkeypatch.setattr(batting, "recent_totals", lambda rows: dealt.append(rows.count()) or totals(rows))
    backtest._replay(state, "batter", "strike_rate", batting.TIE_BREAKERS, Thresholds())
    assert dealt == [sum(min(10, 120 - i) for i in range(120))]
