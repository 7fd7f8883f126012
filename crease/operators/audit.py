"""Reports over the append-only routing audit log.

The log is appended once per daily run and a run can be appended twice by a
retried job, so every report first keeps one copy of identical rows.
``run_ts`` is ISO text without a zone, so text order is time order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease import config
from crease.operators.ordering import global_rank


LOG_COLUMNS = [
    "run_ts",
    "player",
    "player_id",
    "entity_type",
    "anomaly_type",
    "severity",
    "sr_zscore",
    "action_taken",
    "action_reason",
    "ai_narrative",
    "recommended_action",
]


def distinct_log(actions: DataFrame) -> DataFrame:
    return actions.dropDuplicates()


def _rest(order_cols: list[str]) -> list[F.Column]:
    """The log columns not yet in an order, as final tie-breakers, so rows
    that differ only there still get one fixed order."""
    return [F.col(c).asc_nulls_last() for c in LOG_COLUMNS if c not in order_cols]


def decision_distribution(actions: DataFrame) -> DataFrame:
    """Decisions per run, action and entity type."""
    return distinct_log(actions).groupBy("run_ts", "action_taken", "entity_type").agg(F.count(F.lit(1)).alias("decisions"))


def _severity_rank(action: F.Column) -> F.Column:
    return F.when(action == config.ACTIONS[0], 3).when(action == config.ACTIONS[1], 2).when(action == config.ACTIONS[2], 1).otherwise(0)


def history_by_player(actions: DataFrame) -> DataFrame:
    """Per (player_id, entity_type): runs, decisions per action, first and
    last run, and the decision of the last run (most severe if several).

    Everything is one aggregation: the last decision is the max of a struct
    led by run_ts, so a player present in every run is reduced map-side."""
    log = distinct_log(actions)
    a = F.col("action_taken")

    def n(action: str) -> F.Column:
        return F.count(F.when(a == action, 1))

    agg = log.groupBy("player_id", "entity_type").agg(
        F.countDistinct("run_ts").alias("runs"),
        n("ALERT").alias("alerts"),
        n("WATCHLIST").alias("watchlists"),
        n("LOG").alias("logs"),
        F.min("run_ts").alias("first_run_ts"),
        F.max("run_ts").alias("last_run_ts"),
        F.max(F.struct(F.col("run_ts"), _severity_rank(a).alias("sev"), a.alias("action"))).alias("_last"),
    )
    # Least player name among rows of the last run; joining on the run as
    # well spreads a player who appears in every run over many keys.
    last = agg.select("player_id", "entity_type", F.col("last_run_ts").alias("run_ts"))
    names = (
        log.join(last, on=["player_id", "entity_type", "run_ts"], how="left_semi")
        .groupBy("player_id", "entity_type")
        .agg(F.min("player").alias("player"))
    )
    out = agg.join(names, on=["player_id", "entity_type"], how="left")
    return out.select(
        "player_id",
        "entity_type",
        "player",
        "runs",
        "alerts",
        "watchlists",
        "logs",
        "first_run_ts",
        "last_run_ts",
        F.col("_last.action").alias("last_action"),
    )


def latest_run(actions: DataFrame) -> DataFrame:
    """Rows of the most recent run ranked by |z| (nulls last), then names."""
    log = distinct_log(actions)
    last = log.agg(F.max("run_ts").alias("_last"))
    rows = log.join(last, log["run_ts"] == last["_last"])
    order = [
        F.abs(F.col("sr_zscore")).desc_nulls_last(),
        F.col("player").asc_nulls_last(),
        F.col("player_id").asc_nulls_last(),
        F.col("entity_type").asc_nulls_last(),
        F.col("anomaly_type").asc_nulls_last(),
        F.col("action_reason").asc_nulls_last(),
    ]
    order += _rest(["sr_zscore", "player", "player_id", "entity_type", "anomaly_type", "action_reason"])
    ranked = global_rank(rows, order)
    return ranked.select(
        "rank",
        "player",
        "player_id",
        "entity_type",
        "anomaly_type",
        "severity",
        "sr_zscore",
        "action_taken",
        "action_reason",
        "recommended_action",
    )


def recent_count(actions: DataFrame, action: str, now: dt.datetime | None, count_name: str, threshold: int) -> DataFrame:
    """Decisions of ``action`` logged since midnight starting the day before
    ``now`` (calendar days), and whether the count exceeds ``threshold``."""
    log = distinct_log(actions)
    now_col = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    since = F.date_sub(F.to_date(now_col), 1).cast("timestamp")
    ts = F.try_to_timestamp(F.col("run_ts"))
    counted = log.agg(F.count(F.when((F.col("action_taken") == action) & (ts >= since), 1)).alias(count_name))
    return counted.select(
        count_name, (F.col(count_name) > threshold).alias("triggered"), now_col.alias("reference_time")
    )


def recent_alerts(actions: DataFrame, limit: int = 20) -> DataFrame:
    """The most recent ALERT decisions (newest run first, then largest |z|)."""
    log = distinct_log(actions).filter(F.col("action_taken") == "ALERT")
    order = [
        F.col("run_ts").desc_nulls_last(),
        F.abs(F.col("sr_zscore")).desc_nulls_last(),
        F.col("player").asc_nulls_last(),
        F.col("player_id").asc_nulls_last(),
        F.col("entity_type").asc_nulls_last(),
    ]
    order += _rest(["run_ts", "sr_zscore", "player", "player_id", "entity_type"])
    top = log.orderBy(*order).limit(limit)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(
        rank.alias("rank"),
        "player",
        "anomaly_type",
        F.round("sr_zscore", 2).alias("z_score"),
        "recommended_action",
        F.col("run_ts").alias("alert_time"),
    )
