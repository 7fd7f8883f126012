"""Deviation scoring: each career player's recent form against their own
match-level baseline, classified and unioned into one anomaly feed.

Batters are scored on strike rate, bowlers on economy; both share the same
column shape so the feed is a by-name union.  The delta is rounded before it
is divided by the spread, and a thin spread falls back to a share of the
mean, so a player with near-identical innings does not explode the z-score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease import config
from crease.functions import metrics as m

FEED_COLUMNS = [
    "player",
    "player_id",
    "entity_type",
    "career_matches",
    "recent_matches",
    "career_metric",
    "recent_metric",
    "sr_delta",
    "sr_zscore",
    "career_dot_pct",
    "recent_dot_pct",
    "dot_delta",
    "consistency_score",
    "consistency_label",
    "anomaly_flag",
    "anomaly_type",
    "severity",
    "checked_at",
]


def _classify(df: DataFrame, run_ts: str, t: config.Thresholds) -> DataFrame:
    return df.withColumns(
        {
            "anomaly_flag": m.anomaly_flag("sr_zscore", "dot_delta", t),
            "severity": m.severity("sr_zscore", t),
            "checked_at": F.lit(run_ts),
        }
    ).select(*FEED_COLUMNS)


def batter_scores(recent: DataFrame, career: DataFrame, run_ts: str, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Strike-rate deviation of every career batter with recent innings."""
    c = career.select(
        "batter",
        "batter_id",
        F.col("matches").alias("career_matches"),
        F.col("career_avg_sr").alias("career_metric"),
        F.col("career_stddev_sr").alias("_sd"),
        F.col("dot_pct").alias("career_dot_pct"),
        "consistency_score",
        "consistency_label",
    )
    r = recent.select("batter", "batter_id", "recent_matches", F.col("recent_sr").alias("recent_metric"), "recent_dot_pct")
    j = r.join(c, on=["batter", "batter_id"], how="inner")
    z = m.zscore("sr_delta", "_sd", "career_metric", t.batter_sd_floor, t.batter_sd_fallback)
    scored = j.withColumns(
        {
            "player": F.col("batter"),
            "player_id": F.col("batter_id"),
            "entity_type": F.lit("batter"),
            "sr_delta": F.round(F.col("recent_metric") - F.col("career_metric"), 1),
            "dot_delta": F.round(F.col("recent_dot_pct") - F.col("career_dot_pct"), 1),
        }
    ).withColumn("sr_zscore", z)
    zc, dd = F.col("sr_zscore"), F.col("dot_delta")
    kind = (
        F.when(zc >= t.z_flag, F.lit("SR_SPIKE"))
        .when(zc <= -t.z_flag, F.lit("SR_DROP"))
        .when(dd >= t.dot_flag, F.lit("DOT_SPIKE"))
        .when(dd <= -t.dot_flag, F.lit("DOT_DROP"))
        .otherwise(F.lit("NORMAL"))
    )
    return _classify(scored.withColumn("anomaly_type", kind), run_ts, t)


def bowler_scores(recent: DataFrame, career: DataFrame, run_ts: str, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Economy deviation of every career bowler with recent innings; a
    positive z means the bowler has become more expensive."""
    c = career.select(
        "bowler",
        "bowler_id",
        F.col("matches").alias("career_matches"),
        F.col("career_avg_economy").alias("career_metric"),
        F.col("career_stddev_economy").alias("_sd"),
        F.col("dot_pct").alias("career_dot_pct"),
    )
    r = recent.select("bowler", "bowler_id", "recent_matches", F.col("recent_economy").alias("recent_metric"), "recent_dot_pct")
    j = r.join(c, on=["bowler", "bowler_id"], how="inner")
    z = m.zscore("sr_delta", "_sd", "career_metric", t.bowler_sd_floor, t.bowler_sd_fallback)
    scored = j.withColumns(
        {
            "player": F.col("bowler"),
            "player_id": F.col("bowler_id"),
            "entity_type": F.lit("bowler"),
            "sr_delta": F.round(F.col("recent_metric") - F.col("career_metric"), 2),
            "dot_delta": F.round(F.col("recent_dot_pct") - F.col("career_dot_pct"), 1),
            "consistency_score": F.lit(None).cast("double"),
            "consistency_label": F.lit(None).cast("string"),
        }
    ).withColumn("sr_zscore", z)
    zc, dd = F.col("sr_zscore"), F.col("dot_delta")
    kind = (
        F.when(zc >= t.z_flag, F.lit("ECONOMY_SPIKE"))
        .when(zc <= -t.z_flag, F.lit("ECONOMY_DROP"))
        .when(dd <= -t.dot_flag, F.lit("DOT_DROP"))
        .when(dd >= t.dot_flag, F.lit("DOT_SPIKE"))
        .otherwise(F.lit("NORMAL"))
    )
    return _classify(scored.withColumn("anomaly_type", kind), run_ts, t)


def feed(batters: DataFrame, bowlers: DataFrame) -> DataFrame:
    """Every scored career player, flagged or not, batters and bowlers."""
    return batters.unionByName(bowlers)


def flag_counts(feed_df: DataFrame) -> DataFrame:
    """One row of flagged counts; an empty flagged set gives zeros."""
    flagged = feed_df.filter(F.col("anomaly_flag"))

    def n(cond: F.Column) -> F.Column:
        return F.count(F.when(cond, 1))

    return flagged.agg(
        F.count(F.lit(1)).alias("total_flagged"),
        n(F.col("entity_type") == "batter").alias("batters"),
        n(F.col("entity_type") == "bowler").alias("bowlers"),
        n(F.col("severity") == "HIGH").alias("high"),
        n(F.col("severity") == "MEDIUM").alias("medium"),
        n(F.col("severity") == "LOW").alias("low"),
    )
