"""Batters' form during play, from the live ball feed.

One stream keeps the valid message of every ball that may still be corrected.  A
message counts if it arrives within half an hour of its ball, and the feed is in order
of arrival, so a ball leaves the state once balls half an hour younger have come in.
Each batch writes the balls that changed under its own number; a batch that is repeated
after a stop replaces its own output.  A second stream puts late messages aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease import config
from crease.functions import metrics as m
from crease.operators import batting
from crease.plans.gold import Gold
from crease.sources import sinks
from crease.sources.tables import Inputs
from crease.streaming.ingest import table_stream

LATE = "received_at > event_time + interval 30 minutes"
_HELD = "31 minutes"  # a little over the time in which messages count
BALL = ["match_id", "innings_number", "over_number", "ball_index"]

FEED_SCHEMA = T.StructType(
    [T.StructField("message_id", T.LongType()), T.StructField("revision", T.IntegerType())]
    + [T.StructField(c, T.TimestampType()) for c in ("event_time", "received_at")]
    + [T.StructField(c, T.StringType()) for c in ("match_id", "gender", "match_type", "batter_id")]
    + [T.StructField(c, T.IntegerType()) for c in ("innings_number", "over_number", "ball_index", "runs_batter", "extras_wides", "extras_noballs")]
    + [T.StructField("is_super_over", T.BooleanType())]
)


def valid_messages(feed: DataFrame) -> DataFrame:
    """The valid message of each ball so far: the highest revision, then the greatest id.  Works on streams and tables.

    Repeated messages change nothing, since equal messages give an equal maximum."""
    rest = [c for c in feed.columns if c not in (*BALL, "event_time", "received_at", "revision", "message_id")]
    message = F.struct("revision", "message_id", *rest)
    on_time = feed.withWatermark("event_time", _HELD).filter(f"not ({LATE})")
    return on_time.groupBy("event_time", *BALL).agg(F.max(message).alias("message"))


def run_feed(feed: DataFrame, root: str) -> None:
    """Apply the messages available now; ``root`` keeps both outputs and the checkpoints."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/balls/batch_id={batch_id}")

    balls = valid_messages(feed).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint-balls")
    late = feed.filter(LATE).writeStream.format("parquet").option("path", f"{root}/late").option("checkpointLocation", f"{root}/checkpoint-late")
    for writer in (balls, late):
        writer.trigger(availableNow=True).start().awaitTermination()


def live_innings(balls: DataFrame) -> DataFrame:
    """Innings of the male T20 batters in ``balls`` (any number of versions of each ball)."""
    latest = balls.groupBy(*BALL).agg(F.max(F.struct("message", "event_time")).alias("last")).select(*BALL, "last.message.*", "last.event_time")
    counting = latest.filter("gender = 'male' and match_type = 'T20' and not is_super_over and extras_wides is null and extras_noballs is null and batter_id is not null")
    innings = counting.groupBy("batter_id", "match_id", "innings_number").agg(
        F.min("event_time").alias("started_at"), F.sum("runs_batter").alias("runs"), F.count("*").alias("balls")
    )
    return innings.withColumn("strike_rate", F.col("runs") / F.col("balls") * 100)


def live_form(live: DataFrame, stored: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """``live`` innings with the mean of the last ten and how far it lies from the stored career.

    ``stored`` is the result of :func:`crease.operators.batting.rolling_form`.  Only its
    last nine innings of a batter can enter a mean with a live one."""
    career = stored.groupBy("batter_id").agg(F.avg("strike_rate").alias("career_avg_sr"), F.stddev_samp("strike_rate").alias("career_stddev_sr"))
    columns = live.columns
    playing = live.select("batter_id").distinct()
    before = stored.filter(F.col("match_rank") < t.rolling_rows).join(playing, "batter_id", "left_semi").select("batter_id", "strike_rate", (-F.col("match_rank")).alias("place"))
    rows = live.withColumn("place", F.lit(0)).unionByName(before, allowMissingColumns=True)
    last = Window.partitionBy("batter_id").orderBy("place", "started_at", "match_id", "innings_number").rowsBetween(1 - t.rolling_rows, 0)
    recent = rows.withColumn("recent_sr", F.avg("strike_rate").over(last)).filter("place = 0").select(*columns, "recent_sr")
    scored = recent.join(career, "batter_id", "left").withColumn("delta", F.col("recent_sr") - F.col("career_avg_sr"))
    z = m.deviations("delta", "career_stddev_sr", "career_avg_sr", t.batter_sd_floor, t.batter_sd_fallback)
    scored = scored.withColumn("sr_zscore", F.when(F.col("delta").isNotNull(), z)).withColumn("severity", m.severity("sr_zscore", t))
    return scored.select(*columns, "recent_sr", "career_avg_sr", "career_stddev_sr", "sr_zscore", "severity")


def stream_live_form(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the ``ball_feed`` table of ``base_dir``; returns the form of every batter in it.

    With the ``work_dir`` of an earlier call, only messages that are new since are read."""
    work = work_dir or sinks.new_run_dir(spark, "live-form")
    run_feed(table_stream(spark, base_dir, "ball_feed", FEED_SCHEMA, max_files), work)
    stored = batting.rolling_form(Gold(Inputs(spark, base_dir)).batter_by_match)
    return live_form(live_innings(spark.read.parquet(f"{work}/balls")), stored)
