"""Corrections, incremental careers, replayed anomalies, adjusted ratings, pages and stored tables.

Balls and documents written in the tests are made up."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.operators import backtest, corrections, ratings
from crease.plans import history, incremental, jobs, pages
from crease.plans.gold import Gold
from crease.sources import documents, sinks
from crease.sources.tables import BRONZE_SCHEMA, Inputs
from crease.streaming.ingest import MATCH_FILES_SCHEMA

RUN_TS = "2024-07-01T06:00:00"


def same_rows(a, b):
    rows = [sorted(map(str, df.select(*sorted(a.columns)).collect())) for df in (a, b)]
    assert rows[0] == rows[1] and rows[0]


@pytest.fixture(scope="module")
def odd(spark, data_root, tmp_path_factory):
    return Gold(Inputs(spark, f"{data_root}/odd"), RUN_TS, stage_dir=str(tmp_path_factory.mktemp("stage")))


def test_correction_names_every_differing_column(spark):
    def file(match, balls, day=2):
        innings = [{"team": "T", "overs": [{"deliveries": [{"batter": "A", "bowler": "B", "runs": {"batter": r, "total": r}} for r in balls]}]}]
        content = json.dumps({"info": {"dates": ["2024-01-01"]}, "innings": innings if balls else []}).encode()
        return (f"/landing/{day}/{match}.json", dt.datetime(2024, 1, day), len(content), content)

    before = spark.createDataFrame([file("1", [1, 2, 3]), file("2", [4]), file("3", [0]), file("4", [5])], MATCH_FILES_SCHEMA)
    stored = documents.ingest(before)
    again = stored.where("match_id = '1' and ball_index = 0")  # a repeated row changes nothing
    other = again.withColumn("venue", F.lit("Other"))  # a second value in one column does
    landed = spark.createDataFrame([file("1", [1, 6], 3), file("2", [4, 4], 3), file("3", [], 3), file("5", [1], 3)], MATCH_FILES_SCHEMA)
    found = corrections.correction_diff(stored.union(again).union(other), landed).collect()
    assert sorted((r["match_id"], r["ball_index"], r["change"], r["changed_columns"]) for r in found) == [
        ("1", 0, "changed", ["venue"]),
        ("1", 1, "changed", ["runs_batter", "runs_total"]),
        ("1", 2, "removed", []),
        ("2", 1, "added", []),
        ("3", 0, "removed", []),
    ]


def test_updated_careers_equal_a_full_rebuild(spark, odd, tmp_path):
    report = {(r["entity_type"], r["player"], r["player_id"]): r for r in incremental.refresh_players(odd, str(tmp_path)).collect()}
    merged = documents.upsert(odd.deliveries, odd.inputs.match_files)
    rebuilt = Gold(odd.inputs, RUN_TS, deliveries=merged, stage_dir=str(tmp_path / "stage"))
    for role, total in (("batter", "runs"), ("bowler", "wickets")):
        after = getattr(rebuilt, f"{role}_career").drop("career_stddev_sr", "career_avg_sr", "career_avg_boundary_pct", "career_avg_economy", "career_stddev_economy")
        same_rows(after, spark.read.parquet(f"{tmp_path}/{role}_career"))
        old, new = ({(r[0], r[1]): r for r in df.collect()} for df in (getattr(odd, f"{role}_career"), after))
        for key in old.keys() | new.keys():
            row = report.get((role, *key))
            if key not in old or key not in new:
                assert row["change"] == ("new" if key in new else "dropped")
            elif old[key][total] != new[key][total] or old[key]["matches"] != new[key]["matches"]:
                assert (row["change"], row["total_before"], row["total_after"]) == ("changed", old[key][total], new[key][total])


def test_replay_equals_a_feed_built_from_earlier_balls(odd):
    found = backtest.replay(odd.batter_innings, odd.bowler_by_match).toPandas()
    dates = found["as_of"].value_counts().index[:2]
    for as_of in dates:
        then = Gold(odd.inputs, RUN_TS, deliveries=odd.deliveries.where(F.col("match_date") <= str(as_of)))
        names = {"batter": then.batter_by_match, "bowler": then.bowler_by_match}
        month = F.date_format("match_date", "yyyy-MM") == str(as_of)[:7]
        active = {(kind, *r) for kind, df in names.items() for r in df.where(month).select(kind, f"{kind}_id").distinct().collect()}
        flagged = {(r["entity_type"], r["player"], r["player_id"], r["sr_zscore"], r["anomaly_type"]) for r in then.anomaly_feed.where("anomaly_flag").collect()}
        got = found[found["as_of"] == as_of]
        assert {tuple(r) for r in got[["entity_type", "player", "player_id", "sr_zscore", "anomaly_type"]].itertuples(index=False)} == {f for f in flagged if f[:3] in active}
    innings = odd.batter_by_match.toPandas()
    for row in found[(found["entity_type"] == "batter") & (found["next_innings"].between(1, 9))].head(5).itertuples():
        later = innings[(innings["batter"] == row.player) & (innings["batter_id"] == row.player_id) & (innings["match_date"] > row.as_of)]
        assert len(later) == row.next_innings and abs(later["strike_rate"].mean() - row.next_metric) < 1e-6


def test_ratings_minimise_the_penalised_squares(spark):
    rng = np.random.default_rng(1)
    balls = [(f"b{i % 7}", f"w{rng.integers(0, 5)}", int(rng.choice([0, 1, 4, 6])) + (i % 7 == 0)) for i in range(4000)]
    silver = spark.createDataFrame(
        [(b, b, w, w, r, True) for b, w, r in balls] + [("x", None, "w", "w1", 6, True), ("b1", "b1", "w1", "w1", 6, False)],
        "batter string, batter_id string, bowler string, bowler_id string, runs_batter int, is_legal boolean",
    )
    players = sorted({b for b, _, _ in balls}) + sorted({w for _, w, _ in balls})
    x = np.zeros((len(balls), len(players)))
    for i, (b, w, _) in enumerate(balls):
        x[i, players.index(b)] = x[i, players.index(w)] = 1
    y = np.array([r for _, _, r in balls], dtype=float)
    best = 100 * (y.mean() + np.linalg.solve(x.T @ x + 30 * np.eye(len(players)), x.T @ (y - y.mean())))
    got = {r["player_id"]: r["adjusted_rate"] for r in ratings.opponent_adjusted(silver).collect()}
    assert got.keys() == set(players) and np.allclose([got[p] for p in players], best, rtol=1e-5)
    assert ratings.opponent_adjusted(silver.limit(0)).count() == 0


def test_pages_hold_what_single_lookups_give(odd):
    found = pages.player_pages(odd)
    assert found.count() == odd.batter_career.where("batter is not null").count() + odd.bowler_career.where("bowler is not null").count()
    page = found.where("entity_type = 'batter'").orderBy(F.desc("runs")).first()
    mine = odd.batter_by_match.where(F.col("batter") == page["player"])
    assert len(page["trend"]) == mine.count() and page["highest_score"] == mine.agg(F.max("runs")).first()[0]
    assert [p["phase"] for p in page["phases"]][:1] == ["Powerplay"] and page["form_direction"].startswith("delta-")
    assert page["trend"] == sorted(page["trend"], key=lambda t: (t["match_date"] or dt.date.min, t["match_id"], t["innings_number"]))


def test_jobs_store_tables_and_grow_logs(spark, data_root, tmp_path):
    base, home = f"{data_root}/odd", str(tmp_path)
    for run in ("2024-07-01", "2024-07-02", "2024-07-02"):
        rows = jobs.bronze_quality_checks(spark, base, run, home)
        assert rows.count() == 8
        decided = jobs.route_actions(spark, base, run, home).count()
    assert sinks.read_log(spark, f"{home}/quality_log").count() == 16
    assert decided and sinks.read_log(spark, f"{home}/agent_actions").count() == 2 * decided


class Listed(Inputs):
    """Inputs whose landing folder shows some of its files."""

    def __init__(self, inputs, condition):
        super().__init__(inputs.spark, inputs.base_dir)
        self._shown = inputs.match_files.where(condition)

    @property
    def match_files(self):
        return self._shown


def test_history_holds_the_careers_of_every_day(spark, data_root, tmp_path):
    """Landing files are moved to three days here; the history of three runs equals that of one, and each day a rebuild."""
    inputs = Inputs(spark, f"{data_root}/odd")
    day = F.timestamp_add("DAY", F.pmod(F.crc32(F.encode(F.col("path"), "UTF-8")), F.lit(3)).cast("int"), F.lit("2024-08-01").cast("timestamp"))
    inputs = Listed(inputs, "true")
    inputs._shown = sinks.store(inputs.match_files.withColumn("modification_time", day), str(tmp_path / "files"))
    whole = history.update_history(inputs, str(tmp_path / "whole"))
    for last in ("2024-08-01", "2024-08-02", "2024-08-02", "2024-08-03"):
        grown = history.update_history(Listed(inputs, f"modification_time <= '{last}'"), str(tmp_path / "grown"))
    same_rows(whole, grown)
    assert spark.read.parquet(str(tmp_path / "grown" / "runs")).count() == 3
    for last in (None, "2024-08-01", "2024-08-02", "2024-08-03"):
        merged = documents.upsert(inputs.deliveries, inputs.match_files.where(F.col("modification_time") <= F.lit(last)))
        g = Gold(inputs, RUN_TS, deliveries=merged, stage_dir=str(tmp_path / f"stage-{last}"))
        careers = history.career_values(g.batter_career, "batter").union(history.career_values(g.bowler_career, "bowler"))
        at = F.lit(last or "2024-07-31").cast("date")
        valid = whole.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= at)))
        same_rows(careers, valid.select(*careers.columns))


def test_partition_columns_keep_empty_texts_and_nulls(spark, tmp_path):
    rows = spark.createDataFrame([("m1", "", None), ("m2", None, ""), ("m3", "2019/20", "male")], "match_id string, season string, gender string")
    rows = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMA])
    same_rows(sinks.store(rows, str(tmp_path / "t"), ["gender", "season"]), rows)
