"""Batter innings from silver balls.  Names are made up for the test."""

from crease.operators import batting

BALLS = [  # batter, runs, player out, kind of wicket
    ("A", 4, None, None), ("A", 0, "A", "caught"), ("A", 1, "A", "retired hurt"), ("A", 6, "B", "run out"), ("B", 0, "B", None), ("C", 2, None, None),
]


def silver_balls(spark):
    keys = "'i' AS batter_id, 'm' AS match_id, DATE'2024-01-01' AS match_date, '2024' AS season, 0 AS innings_number, 'X' AS team_batting, 'X' AS team_home"
    balls = spark.createDataFrame(BALLS, "batter string, runs_batter int, player_out string, wicket_kind string")
    return balls.selectExpr(
        "*", *keys.split(", "), "'Y' AS team_away", "'X' AS match_winner", "'V' AS venue", "true AS is_legal", "1 AS batting_position",
        "player_out IS NOT NULL AS is_wicket", "runs_batter = 0 AS is_dot_ball", "runs_batter IN (4, 6) AS is_boundary", "runs_batter = 4 AS is_four", "runs_batter = 6 AS is_six",
    )


def test_innings_add_up_over_all_kinds_of_dismissal(spark):
    rows = batting.innings_rows(silver_balls(spark)).select("batter", "runs", "balls_faced", "dot_balls", "boundaries", "is_out", "dismissal_kind", "dismissal_balls").collect()
    assert {tuple(r) for r in rows} == {("A", 11, 4, 1, 2, 1, "retired hurt", 2), ("B", 0, 1, 1, 0, 1, None, 1), ("C", 2, 1, 0, 0, 0, None, 0)}


def test_balls_are_not_sorted_to_make_innings(spark, tmp_path):
    silver_balls(spark).write.parquet(f"{tmp_path}/silver")
    plan = batting.innings_rows(spark.read.parquet(f"{tmp_path}/silver"))._jdf.queryExecution().sparkPlan().toString()
    steps = [line for line in plan.splitlines() if "Aggregate(" in line]
    assert "HashAggregate(" in steps[-1]  # the step next to the stored balls
