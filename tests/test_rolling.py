"""The hot-key-safe rolling operator equals Spark's window definition, bit
for bit, on made-up rows that include a dominant id, nulls and ties."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from crease.operators.ordering import global_rank, rolling_over_rows


def make_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        pid = "hot" if rng.random() < 0.4 else f"p{rng.randint(1, 40)}"
        v = None if rng.random() < 0.05 else round(rng.uniform(0, 300), 2)
        day = None if rng.random() < 0.02 else rng.randint(0, 50)
        rows.append((pid, i, day, v))
    return rows


def test_rolling_equals_window(spark):
    df = spark.createDataFrame(make_rows(), "pid string, seq int, day int, v double").repartition(7)
    order = [F.col("day").asc_nulls_first(), F.col("seq")]
    got = rolling_over_rows(df, "pid", "day", order[1:], {"mean_v": "v"}, 10)
    w = Window.partitionBy("pid").orderBy(*order)
    expected = df.select(
        "*",
        F.round(F.avg("v").over(w.rowsBetween(-9, 0)), 2).alias("mean_v"),
        (F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) - F.row_number().over(w) + 1)
        .cast("int")
        .alias("match_rank"),
    )
    assert got.columns == expected.columns
    assert sorted(got.collect()) == sorted(expected.collect())


def test_global_rank_is_a_permutation(spark):
    df = spark.createDataFrame(make_rows(500), "pid string, seq int, day int, v double").repartition(5)
    ranked = global_rank(df, [F.col("v").desc_nulls_last(), F.col("seq")])
    got = [r["seq"] for r in ranked.orderBy("rank").collect()]
    rows = sorted(make_rows(500), key=lambda r: (r[3] is None, -(r[3] or 0), r[1]))
    assert got == [r[1] for r in rows]
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, 501))


def test_career_form_equals_latest_rolling_row(spark, data_root):
    from crease.operators import batting, bowling
    from crease.plans.gold import Gold
    from crease.sources.tables import Inputs

    gold = Gold(Inputs(spark, f"{data_root}/odd"))
    for operator, innings, who, form in (
        (batting, gold.batter_innings, "batter", {"rolling_avg_sr": "strike_rate", "rolling_avg_boundary_pct": "boundary_pct"}),
        (bowling, gold.bowler_by_match, "bowler", {"rolling_avg_economy": "economy"}),
    ):
        stored = innings.persist()
        expected = operator.rolling_form(stored).filter("match_rank = 1").select(f"{who}_id", *form)
        got = batting.latest_form(stored, f"{who}_id", who, form, 10, operator.TIE_BREAKERS)
        assert sorted(got.collect()) == sorted(expected.collect()) and got.count() > 50
        stored.unpersist()
