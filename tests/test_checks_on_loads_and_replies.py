"""Stated numbers and drift between loads, on rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.operators import claims, drift


@pytest.mark.parametrize(
    ("text", "numbers"),
    [
        ("Strike rate -12.5% in T20, 2nd of 10 matches", ["12.5", "10"]),
        ("a12.5 12.5b 3.0.", ["3.0"]),
        ("1,234 and 5.", ["1", "234", "5"]),
        ("é9 9é .5", ["5"]),
        ("", []),
    ],
)
def test_numbers_are_read_as_written(spark, text, numbers):
    row = spark.createDataFrame([(text,)], "t string").select(claims.stated_numbers("t").alias("n")).first()
    assert row["n"] == numbers


def test_wrong_numbers_hold_alerts_back(spark):
    feed = spark.createDataFrame(
        [("A", "1", "batter", 131.25, 98.045, -33.2, -2.61, 35.0, None, None, 10, 42), ("B", None, "bowler", *[None] * 9)],
        "player string, player_id string, entity_type string, " + ", ".join(f"{c} double" for c in claims.METRICS[:7]) + ", recent_matches long, career_matches long",
    )
    said = [
        ("A", "ALERT", "From 131.3 to 98.05, down 33.2 over 10 of 42 matches; 35 dots", []),
        ("A", "ALERT", "From 131.2 to 98, z 2.6, T20", ["131.2"]),
        ("A", "WATCHLIST", "7 and 7 and 2.610", ["7", "7"]),
        ("A", "ALERT", "no number", []),
    ]
    for player, action, text, wrong in said:
        decided = spark.createDataFrame([(player, "1", "batter", action, text), ("B", None, "bowler", "LOG", None)], "player string, player_id string, entity_type string, action_taken string, ai_narrative string")
        (row,) = claims.check_numbers(decided, feed).collect()
        assert (row["unsupported"], row["decision"]) == (wrong, "HELD" if wrong and action == "ALERT" else action), text


def innings(rng, n, runs, month, start):
    return [(str(start + i), 0, int(r), 1, False, False, False, month) for i, r in enumerate(rng.poisson(runs, n))]


def test_planted_shift_is_found_and_equal_loads_stay_quiet(spark):
    rng = np.random.default_rng(6)
    schema = "match_id string, innings_number int, runs_total int, runs_extras int, is_wicket boolean, is_dot_ball boolean, is_boundary boolean, landing_month string"
    stored = innings(rng, 400, 150, None, 0)
    landed = innings(rng, 80, 150, "2024-01", 1000) + innings(rng, 80, 162, "2024-02", 2000)
    found = {(r["landing_month"], r["measure"]): r for r in drift.drift(spark.createDataFrame(landed, schema), spark.createDataFrame(stored, schema)).collect()}
    assert len(found) == 10 and [k for k, r in found.items() if r["drifted"]] == [("2024-02", "runs")]
    for month in ("2024-01", "2024-02"):
        new, old = ([r[2] for r in rows if r[7] in (month, None)] for rows in (landed, stored))
        distance = max(abs(np.mean(np.array(new) <= x) - np.mean(np.array(old) <= x)) for x in new + old)
        row = found[month, "runs"]
        size = distance**2 * 80 * 400 / 480
        series = 2 * sum((-1) ** (k - 1) * np.exp(-2 * k * k * size) for k in range(1, 400))
        assert (row["distance"], row["p_value"]) == (pytest.approx(distance), pytest.approx(series, abs=1e-9))
        assert found[month, "extras"]["p_value"] == 1.0
    assert drift.drift(spark.createDataFrame(landed, schema), spark.createDataFrame([], schema)).isEmpty()


def test_both_series_agree(spark):
    sizes = spark.range(1, 60).select((F.col("id") / 30).alias("s"))
    for s, p in sizes.select("s", drift.chance_of(F.col("s"))).collect():
        assert p == pytest.approx(2 * sum((-1) ** (k - 1) * np.exp(-2 * k * k * s) for k in range(1, 200)), abs=1e-9)
