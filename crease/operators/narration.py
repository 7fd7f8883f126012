"""Narration and routing of flagged anomalies.

A text model is asked elsewhere to narrate each flagged player; its raw
replies arrive as a table.  This module attaches the latest reply to every
flagged anomaly, splits it into an insight and a recommended action, decides
ALERT / WATCHLIST / LOG for each row and shapes the alert, watchlist and audit
tables.  The decision is a column, not a driver-side loop, so routing scales
with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease import config
from crease.functions.metrics import fixed

# Reply layout: "INSIGHT: <text> RECOMMENDED ACTION: <text>" (markers are case-sensitive).
INSIGHT_PATTERN = r"(?s)INSIGHT:\s*(.*?)\s*RECOMMENDED ACTION:"
ACTION_PATTERN = r"(?s)RECOMMENDED ACTION:\s*(.*)"

# The request to the text model, line by line; its reply has the layout above.
PROMPT_LINES = [
    "You are a cricket performance analyst and team selector. Analyse this player anomaly and respond in exactly this format with no extra text:",
    "INSIGHT: [2-3 sentences explaining what is happening and why it matters. Use cricket terminology.]",
    "RECOMMENDED ACTION: [One specific, actionable recommendation for the team management. For batters: batting order, role, "
    "phase to use/avoid. For bowlers: spell length, phase to bowl, matchup to target. Be direct and prescriptive.]",
    "",
]
# Facts that follow: title, column, and decimals of a fraction.
PROMPT_FACTS = [
    ("Player", "player", None),
    ("Role", "entity_type", None),
    ("Anomaly type", "anomaly_type", None),
    ("Severity", "severity", None),
    ("Career average metric", "career_metric", 1),
    ("Recent form metric (last 10 matches)", "recent_metric", 1),
    ("Change (delta)", "sr_delta", 1),
    ("Z-score (standard deviations from career norm)", "sr_zscore", 2),
    ("Career dot ball %", "career_dot_pct", 1),
    ("Recent dot ball %", "recent_dot_pct", 1),
    ("Matches analysed (recent window)", "recent_matches", None),
    ("Career matches", "career_matches", None),
]
MATCHUP_PROMPT = (
    "You are a T20 cricket analyst. Batter: %s. Bowler: %s. Head to head: %s balls, %s runs, strike rate %s, %s dismissals, "
    "dot ball %%: %s%%. Write exactly 2 sentences: one tactical recommendation for the captain and one about the key moment to use this bowler."
)

NARRATIVE_COLUMNS = [
    "player",
    "player_id",
    "entity_type",
    "anomaly_type",
    "severity",
    "career_metric",
    "recent_metric",
    "sr_delta",
    "sr_zscore",
    "recent_matches",
    "career_matches",
    "ai_narrative",
    "recommended_action",
    "model_used",
]

ACTION_COLUMNS = [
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

ROUTED_COLUMNS = [
    "player",
    "player_id",
    "entity_type",
    "anomaly_type",
    "severity",
    "sr_zscore",
    "sr_delta",
    "career_metric",
    "recent_metric",
    "ai_narrative",
    "recommended_action",
    "actioned_at",
]


def prompts(feed: DataFrame) -> DataFrame:
    """The text model's prompt for each flagged player; missing values read "None"."""
    facts = []
    for title, name, decimals in PROMPT_FACTS:
        value = F.col(name) if decimals is None else F.round(name, decimals)
        facts.append(F.concat(F.lit(f"{title}: "), F.coalesce(value.cast("string"), F.lit("None"))))
    prompt = F.concat_ws("\n", *map(F.lit, PROMPT_LINES), *facts)
    return feed.filter("anomaly_flag").select("player", "player_id", "entity_type", prompt.alias("prompt"))


def matchup_prompts(matchup: DataFrame) -> DataFrame:
    """The text model's prompt for the tactical brief of each batter-bowler pair."""
    rates = [fixed(c, 1, "None") for c in ("strike_rate", "dot_pct")]
    prompt = F.format_string(MATCHUP_PROMPT, "batter", "bowler", "balls", "runs", rates[0], "dismissals", rates[1])
    named = matchup.filter(F.col("batter").isNotNull() & F.col("bowler").isNotNull())
    return named.select("batter", "batter_id", "bowler", "bowler_id", prompt.alias("prompt"))


def latest_replies(replies: DataFrame) -> DataFrame:
    """The latest reply per (player_id, entity_type): greatest requested_at,
    then greatest reply_id.  A max over a struct is a partial aggregate, so
    a player with many replies is reduced map-side."""
    latest = replies.groupBy("player_id", "entity_type").agg(
        F.max(F.struct("requested_at", "reply_id", "model", "reply")).alias("_r")
    )
    return latest.select(
        "player_id",
        "entity_type",
        F.lit(True).alias("_has_reply"),
        F.col("_r.model").alias("model_used"),
        F.col("_r.reply").alias("reply"),
    )


def insight(reply) -> F.Column:
    r = F.col(reply) if isinstance(reply, str) else reply
    return F.when(r.isNotNull(), F.regexp_extract(r, INSIGHT_PATTERN, 1))


def recommended_action(reply) -> F.Column:
    r = F.col(reply) if isinstance(reply, str) else reply
    return F.when(r.isNotNull(), F.regexp_extract(r, ACTION_PATTERN, 1))


def narrate(feed: DataFrame, replies: DataFrame) -> DataFrame:
    """Flagged anomalies with the parsed latest model reply (14 columns)."""
    flagged = feed.filter(F.col("anomaly_flag"))
    joined = flagged.join(latest_replies(replies), on=["player_id", "entity_type"], how="left")
    return joined.withColumns(
        {"ai_narrative": insight("reply"), "recommended_action": recommended_action("reply")}
    ).select(*NARRATIVE_COLUMNS)


def decide(narratives: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Add action_taken and action_reason to every narrated row."""
    z = F.coalesce(F.abs(F.col("sr_zscore")), F.lit(0.0))
    sev = F.col("severity")
    action = (
        F.when((z >= t.alert_z) | (sev == "HIGH"), F.lit("ALERT"))
        .when((z >= t.watch_z) | (sev == "MEDIUM"), F.lit("WATCHLIST"))
        .otherwise(F.lit("LOG"))
    )
    zc = F.col("sr_zscore")
    z_text = F.when(zc.isNotNull(), F.format_string("%.2f", F.round(zc, 2))).otherwise(F.lit("n/a"))
    reason = (
        F.when(
            F.col("action_taken") == "ALERT",
            F.concat(F.lit("Z-score "), z_text, F.lit(f" exceeds HIGH threshold ({t.alert_z}). Immediate attention required.")),
        )
        .when(
            F.col("action_taken") == "WATCHLIST",
            F.concat(
                F.lit("Z-score "), z_text, F.lit(f" exceeds MEDIUM threshold ({t.watch_z}). Monitor closely over next 3 matches.")
            ),
        )
        .otherwise(F.concat(F.lit("Z-score "), z_text, F.lit(" below thresholds. Logging for historical record.")))
    )
    return narratives.withColumn("action_taken", action).withColumn("action_reason", reason)


def actions(narratives: DataFrame, run_ts: str, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Audit-log rows of one routing run (11 columns)."""
    return decide(narratives, t).withColumn("run_ts", F.lit(run_ts)).select(*ACTION_COLUMNS)


def routed(narratives: DataFrame, action: str, run_ts: str, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Rows routed to ``action`` (ALERT or WATCHLIST) in this run."""
    decided = decide(narratives, t).filter(F.col("action_taken") == action)
    return decided.withColumn("actioned_at", F.lit(run_ts)).select(*ROUTED_COLUMNS)


def run_summary(action_rows: DataFrame, run_ts: str) -> DataFrame:
    """One row: decisions in the run and how many went to each action."""

    def n(a: str) -> F.Column:
        return F.count(F.when(F.col("action_taken") == a, 1))

    return action_rows.agg(
        F.count(F.lit(1)).alias("decided"),
        n("ALERT").alias("alerts"),
        n("WATCHLIST").alias("watchlist"),
        n("LOG").alias("logged"),
    ).select(F.lit(run_ts).alias("run_ts"), "decided", "alerts", "watchlist", "logged")


def reply_coverage(narratives_with_reply: DataFrame) -> DataFrame:
    """Per entity type: flagged rows, rows with a reply, with an insight and
    with an action."""

    def filled(c: str) -> F.Column:
        return F.count(F.when(F.col(c).isNotNull() & (F.col(c) != ""), 1))

    return narratives_with_reply.groupBy("entity_type").agg(
        F.count(F.lit(1)).alias("flagged"),
        F.count(F.when(F.col("_reply_text").isNotNull(), 1)).alias("with_reply"),
        filled("ai_narrative").alias("with_insight"),
        filled("recommended_action").alias("with_action"),
    )


def narrate_with_reply(feed: DataFrame, replies: DataFrame) -> DataFrame:
    """Like :func:`narrate` but keeps the chosen raw reply as ``_reply_text``."""
    flagged = feed.filter(F.col("anomaly_flag"))
    joined = flagged.join(latest_replies(replies), on=["player_id", "entity_type"], how="left")
    return joined.withColumns(
        {
            "ai_narrative": insight("reply"),
            "recommended_action": recommended_action("reply"),
            "_reply_text": F.col("reply"),
        }
    )
