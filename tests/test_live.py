"""The live feed gives the same form however it is split, and keeps few balls in state.  Messages in the tests are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease.streaming import live
from crease.streaming.ingest import table_stream

START = dt.datetime(2024, 3, 1, 12)


def message(i, ball, runs, revision=1, delay=5, minute=None, **other):
    bowled = START + dt.timedelta(minutes=ball if minute is None else minute)
    row = {"message_id": i, "revision": revision, "event_time": bowled, "received_at": bowled + dt.timedelta(seconds=delay), "match_id": "m", "gender": "male", "match_type": "T20"}
    row |= {"batter_id": "b", "innings_number": 0, "over_number": ball // 6, "ball_index": ball % 6, "runs_batter": runs, "extras_wides": None, "extras_noballs": None, "is_super_over": False}
    return tuple((row | other)[f.name] for f in live.FEED_SCHEMA)


def test_corrections_repeats_and_late_messages(spark, tmp_path):
    """Five messages in each file; the second half comes after a stop."""
    messages = [message(i, i, 1) for i in range(100)]
    messages += [message(100, 3, 6, revision=2, delay=1700), message(101, 4, 6, revision=2, delay=1801), message(50, 50, 1)]
    messages += [message(102, 60, 0, revision=2), message(103, 60, 4, revision=2), message(104, 7, 4, extras_wides=1, revision=2), message(105, 99, 2, batter_id=None, revision=2)]
    messages.sort(key=lambda r: r[3])
    folder = f"{tmp_path}/in/ball_feed.parquet"
    for part in (messages[:55], messages[55:]):
        for i in range(0, len(part), 5):
            spark.createDataFrame(part[i : i + 5], live.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        live.run_feed(table_stream(spark, f"{tmp_path}/in", "ball_feed", live.FEED_SCHEMA, 1), f"{tmp_path}/out")
    found = live.live_innings(spark.read.parquet(f"{tmp_path}/out/balls")).collect()
    # 100 balls; one turns out a wide and one has no batter; ball 3 gives 6 and ball 60 gives 4; the late 6 for ball 4 does not count.
    assert [(r["runs"], r["balls"], r["started_at"]) for r in found] == [(98 + 5 + 3, 98, START)]
    assert [r["message_id"] for r in spark.read.parquet(f"{tmp_path}/out/late").collect()] == [101]


def test_state_stays_small(spark, tmp_path):
    folder = f"{tmp_path}/in/ball_feed.parquet"
    for i in range(0, 240, 20):
        spark.createDataFrame([message(j, j, 1) for j in range(i, i + 20)], live.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    stream = table_stream(spark, f"{tmp_path}/in", "ball_feed", live.FEED_SCHEMA, 1)
    query = live.valid_messages(stream).writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{tmp_path}/c").trigger(availableNow=True).start()
    query.awaitTermination()
    held = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert len(held) >= 12 and max(held) <= 80


def test_form_joins_stored_and_live_innings(spark):
    stored = spark.createDataFrame([("b", 100.0 + i, 12 - i) for i in range(12)] + [("other", 50.0, 1)], "batter_id string, strike_rate double, match_rank int")
    rows = [("b", "m2", 0, START + dt.timedelta(days=1), 30, 10, 300.0), ("b", "m1", 1, START, 20, 10, 200.0), ("new", "m1", 0, START, 5, 10, 50.0)]
    innings = spark.createDataFrame(rows, "batter_id string, match_id string, innings_number int, started_at timestamp, runs long, balls long, strike_rate double")
    found = {(r["batter_id"], r["match_id"]): r for r in live.live_form(innings, stored).collect()}
    rates = [100.0 + i for i in range(12)] + [200.0, 300.0]
    mean, deviation = 105.5, 13**0.5
    for key, upto, severity in ((("b", "m1"), 13, "MEDIUM"), (("b", "m2"), 14, "HIGH")):
        recent = sum(rates[upto - 10 : upto]) / 10
        assert found[key]["recent_sr"] == pytest.approx(recent)
        assert found[key]["sr_zscore"] == pytest.approx((recent - mean) / deviation) and found[key]["severity"] == severity
    assert found["new", "m1"]["recent_sr"] == 50.0 and found["new", "m1"]["sr_zscore"] is None and len(found) == 3


def test_stream_equals_a_batch_over_the_same_messages(spark, data_root, tmp_path):
    found = live.stream_live_form(spark, f"{data_root}/sf0.01", str(tmp_path))
    feed = spark.read.parquet(f"{data_root}/sf0.01/ball_feed.parquet").select(*live.FEED_SCHEMA.names)
    batch = live.live_innings(live.valid_messages(feed))
    keys = ["batter_id", "match_id", "innings_number", "started_at", "runs", "balls"]
    assert sorted(map(tuple, found.select(*keys).collect())) == sorted(map(tuple, batch.select(*keys).collect()))
    assert spark.read.parquet(f"{tmp_path}/late").count() == feed.where(F.expr(live.LATE)).count()
