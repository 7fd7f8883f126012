"""Ranking of large tables, strict documents, lossless numbers, prompts and file sources.

All documents, names and values are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from crease.functions import metrics
from crease.operators import narration
from crease.operators.ordering import global_rank
from crease.sources import documents
from crease.sources.tables import read_landing_folder, read_registry_csv
from crease.streaming.ingest import MATCH_FILES_SCHEMA, table_stream


def test_global_rank_keeps_every_row_of_a_large_table(spark):
    rows = spark.range(1_000_000).select("id", (F.xxhash64("id") % 50_000).alias("v"), F.sha1(F.col("id").cast("string")).alias("text"))
    ranked = global_rank(rows, [F.col("v").desc()])
    total = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank"), F.countDistinct("id")).first()
    assert tuple(total) == (1_000_000, 1_000_000, 1, 1_000_000, 1_000_000)
    edges = ranked.groupBy("v").agg(F.min("rank").alias("lo"), F.max("rank").alias("hi"), F.count("*").alias("n"))
    assert edges.where("hi - lo + 1 <> n").isEmpty()


def document(runs=1, **info):
    ball = {"batter": "A", "bowler": "B", "non_striker": "C", "runs": {"batter": runs, "extras": 0, "total": runs}}
    return json.dumps({"info": {"dates": ["2024-01-01"], **info}, "innings": [{"team": "T", "overs": [{"deliveries": [ball]}]}]})


@pytest.mark.parametrize(
    "content, reason",
    [
        (document(), None),
        (document(dates="2024-01-01"), None),
        ('{"info": "text"}', None),
        ("{}", None),
        (document() + " trailing", "malformed_json"),
        (document() + document(), "malformed_json"),
        (document() + "," + document(), "malformed_json"),
        ("[" + document() + "]", "malformed_json"),
        (document()[:-9], "malformed_json"),
        ("", "malformed_json"),
        ("null", "malformed_json"),
        ("7", "malformed_json"),
        (document(dates=[]), "empty_dates"),
    ],
)
def test_only_single_objects_count(spark, content, reason):
    files = spark.createDataFrame([("/landing/1.json", dt.datetime(2024, 1, 2), len(content), content.encode())], MATCH_FILES_SCHEMA)
    assert [r["reason"] for r in documents.index(files).collect()] == [reason]


@pytest.mark.parametrize("runs, stored", [(4, 4), (4.0, 4), ("4", 4), (1.5, None), ("many", None), (None, 0)])
def test_numbers_are_never_turned_into_zero(spark, runs, stored):
    files = spark.createDataFrame([("/landing/1.json", dt.datetime(2024, 1, 2), 1, document(runs).encode())], MATCH_FILES_SCHEMA)
    row = documents.ingest(files).first()
    assert (row["runs_batter"], row["runs_total"], row["runs_extras"]) == (stored, stored, 0)


def test_prompts_print_values_as_specified(spark):
    feed = spark.createDataFrame(
        [("A", "a1", "batter", "SR spike", "HIGH", 132.04, 150.25, 18.2, 2.125, 30.0, None, 9, 40, True), ("B", "b1", "bowler", "x", "LOW", *[1.0] * 6, 1, 1, False)],
        "player string, player_id string, entity_type string, anomaly_type string, severity string, career_metric double, recent_metric double, "
        "sr_delta double, sr_zscore double, career_dot_pct double, recent_dot_pct double, recent_matches long, career_matches long, anomaly_flag boolean",
    )
    (row,) = narration.prompts(feed).collect()
    lines = row["prompt"].split("\n")
    assert lines[3:] == [
        "",
        "Player: A",
        "Role: batter",
        "Anomaly type: SR spike",
        "Severity: HIGH",
        "Career average metric: 132.0",
        "Recent form metric (last 10 matches): 150.3",
        "Change (delta): 18.2",
        "Z-score (standard deviations from career norm): 2.13",
        "Career dot ball %: 30.0",
        "Recent dot ball %: None",
        "Matches analysed (recent window): 9",
        "Career matches: 40",
    ]
    pairs = spark.createDataFrame(
        [("O'Neil", "1", "B", "2", 12, 18, 150.0, 1, 33.35), (None, "1", "B", "2", 6, 6, 100.0, 0, 0.0)],
        "batter string, batter_id string, bowler string, bowler_id string, balls long, runs long, strike_rate double, dismissals long, dot_pct double",
    )
    (row,) = narration.matchup_prompts(pairs).collect()
    assert "Batter: O'Neil. Bowler: B. Head to head: 12 balls, 18 runs, strike rate 150.0, 1 dismissals, dot ball %: 33.4%. Write" in row["prompt"]


def test_direction_is_reversed_for_economy(spark):
    rows = spark.createDataFrame([(1.0,), (-1.0,), (0.0,), (None,)], "d double")
    assert [r[0] for r in rows.select(metrics.direction("d")).collect()] == ["up", "down", "flat", None]
    assert [r[0] for r in rows.select(metrics.direction("d", lower_is_better=True)).collect()] == ["down", "up", "flat", None]


def test_landing_folder_equals_the_same_files_as_a_table(spark, tmp_path):
    (tmp_path / "landing/deep").mkdir(parents=True)
    (tmp_path / "landing/1.json").write_text(document(4))
    (tmp_path / "landing/deep/2.json").write_text(document(6))
    (tmp_path / "landing/README.txt").write_text("not a document")
    listed = read_landing_folder(spark, str(tmp_path / "landing"))
    table = [(r["path"], r["modification_time"], r["length"], bytes(r["content"])) for r in listed.collect()]
    assert len(table) == 2
    expected = documents.ingest(spark.createDataFrame(table, MATCH_FILES_SCHEMA)).collect()
    assert sorted(documents.ingest(listed).collect()) == sorted(expected) and len(expected) == 2


def test_registry_from_csv(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text('player_id,name,unique_name,key_cricinfo,key_cricketarchive,cricinfo_url\n0a,"O\'Neil, ""Jo""",Jo,007,,\n')
    assert [tuple(r) for r in read_registry_csv(spark, str(path)).collect()] == [("0a", 'O\'Neil, "Jo"', "Jo", "007", None, None)]


@pytest.mark.parametrize("folder", [True, False])
def test_streams_read_single_files_and_folders_of_parts(spark, tmp_path, folder):
    spark.range(6).repartition(2 if folder else 1).write.parquet(str(tmp_path / ("t.parquet" if folder else "parts")))
    if not folder:
        (tmp_path / "t.parquet").write_bytes(next((tmp_path / "parts").glob("*.parquet")).read_bytes())
    stream = table_stream(spark, str(tmp_path), "t", spark.range(1).schema)
    query = stream.writeStream.format("memory").queryName(f"read_{folder}").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(f"read_{folder}").count() == 6
