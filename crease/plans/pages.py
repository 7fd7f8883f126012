"""Scout pages: everything the app shows about a career player in one nested record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import metrics as m
from crease.plans import serving
from crease.plans.gold import Gold

PHASE = (
    "phase string, player_id string, strike_rate double, batting_avg double, economy double, wickets bigint, "
    "dot_pct double, boundary_pct double, boundary_pct_conceded double"
)
TREND = (
    "match_date date, match_id string, innings_number int, player_id string, runs bigint, strike_rate double, "
    "wickets bigint, economy double, opponent string"
)
PAGE = (
    "entity_type string, player string, player_id string, role string, batting_position int, team_batting string, matches bigint, "
    "runs bigint, wickets bigint, career_sr double, economy double, rolling_avg_sr double, rolling_avg_economy double, form_delta double, "
    "form_direction string, form_trajectory string, batting_avg double, bowling_avg double, bowling_sr double, dot_pct double, "
    f"impact_score double, highest_score bigint, hundreds bigint, fifties bigint, text string, verdict_class string, "
    f"phases array<struct<{PHASE}>>, trend array<struct<{TREND}>>"
)


def _fields(rows: DataFrame, ddl: str) -> list[Column]:
    """The columns named in ``ddl`` with their types; null where ``rows`` has none."""
    out = []
    for part in ddl.split(", "):
        name, kind = part.split(" ", 1)
        out.append((F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name))
    return out


def _lists(phases: DataFrame, innings: DataFrame, role: str) -> DataFrame:
    """(player, phases, trend) for each exact name."""
    phases = phases.withColumn("player_id", F.col(f"{role}_id"))
    by_phase = F.sort_array(F.collect_list(F.struct(m.phase_order("phase").alias("order"), "player_id", F.struct(*_fields(phases, PHASE)).alias("row"))))
    innings = innings.withColumn("player_id", F.col(f"{role}_id"))
    listed = phases.groupBy(F.col(role).alias("player")).agg(F.transform(by_phase, lambda x: x["row"]).alias("phases"))
    trend = innings.groupBy(F.col(role).alias("player")).agg(F.sort_array(F.collect_list(F.struct(*_fields(innings, TREND)))).alias("trend"))
    return trend.join(listed, "player", "full")


def _pages(career: DataFrame, texts: DataFrame, lists: DataFrame, role: str) -> DataFrame:
    name, id_col = role, f"{role}_id"
    gain = m.direction("form_delta", lower_is_better=role == "bowler")
    texts = texts.select(F.col(name).alias("_name"), F.col(id_col).alias("_id"), "text", "verdict_class")
    rows = career.filter(F.col(name).isNotNull()).withColumns(
        {"entity_type": F.lit(role), "player": F.col(name), "player_id": F.col(id_col), "form_direction": F.concat(F.lit("delta-"), gain)}
    )
    rows = rows.join(texts, (F.col("player") == F.col("_name")) & F.col("player_id").eqNullSafe(F.col("_id")), "left").join(lists, "player", "left")
    rows = rows.withColumns({"phases": F.coalesce("phases", F.array()), "trend": F.coalesce("trend", F.array())})
    types = PAGE[: PAGE.index(", phases ")]
    return rows.select(*_fields(rows, types), "phases", "trend")


def player_pages(g: Gold) -> DataFrame:
    """One page for each career batter and bowler with a name."""
    batters = (
        serving.batter_cards(g.batter_career)
        .join(serving.batter_role(g.batter_by_match).drop("innings_count"), "batter", "left")
        .join(serving.batter_milestones_by_name(g.batter_by_match), "batter", "left")
    )
    bowlers = g.bowler_career.withColumn("form_delta", F.coalesce("economy_vs_career_delta", F.lit(0.0)))
    trend = g.bowler_by_match.withColumn("opponent", serving.bowler_opponent())
    return _pages(
        batters, serving.form_summary_text(g.batter_career, g.narratives), _lists(g.batter_by_phase, g.batter_by_match, "batter"), "batter"
    ).unionByName(
        _pages(bowlers, serving.bowling_summary_text(g.bowler_career, g.narratives), _lists(g.bowler_by_phase, trend, "bowler"), "bowler")
    )
