"""Serving queries: dashboards, leaderboards, player cards and text boxes.

Each function takes gold DataFrames (and plain parameters) and returns a
DataFrame; user values enter as literals in column expressions, never as
spliced SQL text.  Name lookups that ignore letter case compare ``lower()`` of
both sides, so case-variant namesakes both match.

When a lookup parameter is left out, the lookup key is chosen from the data by
Spark itself (for example the top run scorer) and joined as a one-row table,
so no value travels through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import metrics as m
from crease.operators.ordering import top_k


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def _one_value(df: DataFrame, value: Column, order: list[Column], name: str) -> DataFrame:
    """One-row table holding ``value`` of the first row of ``df`` in ``order``."""
    return df.orderBy(*order).limit(1).select(value.alias(name))


def _match_name(df: DataFrame, name_col: str, name: str | None, default: DataFrame, ignore_case: bool) -> DataFrame:
    """Rows of ``df`` whose ``name_col`` equals ``name`` (or the one-row
    ``default`` table's ``_name`` when ``name`` is None)."""
    key = F.lower(F.col(name_col)) if ignore_case else F.col(name_col)
    if name is not None:
        wanted = F.lower(F.lit(name)) if ignore_case else F.lit(name)
        return df.filter(key == wanted)
    probe = default.select((F.lower("_name") if ignore_case else F.col("_name")).alias("_key"))
    return df.join(F.broadcast(probe), key == F.col("_key")).drop("_key")


# ---------------------------------------------------------------- defaults


def top_scorer_name(batter_career: DataFrame) -> DataFrame:
    return _one_value(batter_career, F.col("batter"), [F.col("runs").desc(), *_asc("batter", "batter_id")], "_name")


def top_wicket_taker_name(bowler_career: DataFrame) -> DataFrame:
    return _one_value(bowler_career, F.col("bowler"), [F.col("wickets").desc(), *_asc("bowler", "bowler_id")], "_name")


# ---------------------------------------------------------------- leaderboards


def leader_top_run_scorers(batter_career: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("runs").desc_nulls_last(), *_asc("batter", "batter_id")]
    return top_k(batter_career, order, k).select(
        "rank", "batter", "batter_id", "matches", "runs", "strike_rate", "batting_avg", "consistency_label", "form_trajectory", "impact_score", "cricinfo_url"
    )


def leader_top_wicket_takers(bowler_career: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("wickets").desc_nulls_last(), *_asc("bowler", "bowler_id")]
    return top_k(bowler_career, order, k).select("rank", "bowler", "bowler_id", "wickets", F.round("economy", 2).alias("economy"))


def leader_hot_form(feed: DataFrame, k: int = 10) -> DataFrame:
    rows = feed.filter(F.col("anomaly_flag") & (F.col("sr_zscore") > 0))
    order = [F.col("sr_zscore").desc_nulls_last(), *_asc("player", "player_id", "entity_type")]
    return top_k(rows, order, k).select(
        "rank", "player", "player_id", "entity_type", "career_metric", "recent_metric", "sr_delta", "sr_zscore", "severity"
    )


def leader_death_specialists(batter_by_phase: DataFrame, min_balls: int = 50, k: int = 10) -> DataFrame:
    rows = batter_by_phase.filter((F.col("phase") == "Death") & (F.col("balls_faced") >= min_balls))
    order = [F.col("strike_rate").desc_nulls_last(), *_asc("batter", "batter_id")]
    return top_k(rows, order, k).select(
        "rank", "batter", "batter_id", "matches", "balls_faced", "runs", "strike_rate", "boundary_pct", "dot_pct"
    )


# ---------------------------------------------------------------- dashboard


def dash_batter_kpis(batter_career: DataFrame) -> DataFrame:
    return batter_career.agg(
        F.countDistinct("batter_id").alias("total_batters"),
        F.sum("matches").alias("total_match_appearances"),
        F.round(F.avg("strike_rate"), 1).alias("avg_strike_rate"),
        F.round(F.avg("batting_avg"), 1).alias("avg_batting_avg"),
    )


def dash_bowler_kpis(bowler_career: DataFrame) -> DataFrame:
    return bowler_career.agg(
        F.countDistinct("bowler_id").alias("total_bowlers"),
        F.sum("wickets").alias("total_wickets"),
        F.round(F.avg("economy"), 2).alias("avg_economy"),
        F.round(F.avg("bowling_avg"), 1).alias("avg_bowling_avg"),
    )


def dash_batter_table(batter_career: DataFrame, k: int = 50) -> DataFrame:
    order = [F.col("impact_score").desc_nulls_last(), *_asc("batter", "batter_id")]
    return top_k(batter_career, order, k).select(
        "rank",
        "batter",
        "batter_id",
        "matches",
        "innings",
        "runs",
        F.round("strike_rate", 1).alias("strike_rate"),
        F.round("batting_avg", 1).alias("batting_avg"),
        "boundaries",
        "sixes",
        F.round("impact_score", 1).alias("impact_score"),
        "consistency_label",
        "form_trajectory",
    )


def dash_bowler_table(bowler_career: DataFrame, k: int = 50) -> DataFrame:
    order = [F.col("wickets").desc_nulls_last(), *_asc("bowler", "bowler_id")]
    return top_k(bowler_career, order, k).select(
        "rank",
        "bowler",
        "bowler_id",
        "matches",
        "wickets",
        F.round("economy", 2).alias("economy"),
        F.round("bowling_avg", 1).alias("bowling_avg"),
        F.round("bowling_sr", 1).alias("bowling_sr"),
        F.round("dot_pct", 1).alias("dot_ball_pct"),
    )


def dash_batter_phase_averages(batter_by_phase: DataFrame) -> DataFrame:
    out = batter_by_phase.groupBy("phase").agg(
        F.round(F.avg("strike_rate"), 1).alias("avg_phase_sr"), F.round(F.avg("runs"), 1).alias("avg_phase_runs")
    )
    return out.orderBy(m.phase_order("phase"))


def dash_bowler_phase_averages(bowler_by_phase: DataFrame) -> DataFrame:
    out = bowler_by_phase.groupBy("phase").agg(
        F.round(F.avg("economy"), 2).alias("avg_economy"), F.round(F.avg("wickets"), 1).alias("avg_wickets")
    )
    return out.orderBy(m.phase_order("phase"))


def dash_anomaly_top50(narratives: DataFrame, k: int = 50) -> DataFrame:
    order = [F.abs(F.col("sr_zscore")).desc_nulls_last(), *_asc("player", "player_id", "entity_type")]
    return top_k(narratives, order, k).select(
        "rank",
        "player",
        "entity_type",
        "anomaly_type",
        "severity",
        F.round("career_metric", 2).alias("career_metric"),
        F.round("recent_metric", 2).alias("recent_metric"),
        F.round("sr_zscore", 2).alias("z_score"),
        "ai_narrative",
        "recommended_action",
    )


def dash_severity_mix(narratives: DataFrame) -> DataFrame:
    return narratives.groupBy("severity").agg(F.count(F.lit(1)).alias("anomaly_count"))


# ---------------------------------------------------------------- player pages


def player_list(career: DataFrame, name_col: str, id_col: str, k: int = 500) -> DataFrame:
    order = [F.col("matches").desc_nulls_last(), *_asc(name_col, id_col)]
    return top_k(career, order, k).select("rank", F.col(name_col).alias("name"))


def batter_card(batter_career: DataFrame, name: str | None = None) -> DataFrame:
    return batter_cards(_match_name(batter_career, "batter", name, top_scorer_name(batter_career), ignore_case=True))


def batter_cards(rows: DataFrame) -> DataFrame:
    """Cards of the career rows given."""
    form_delta = F.bround(F.coalesce(F.col("rolling_avg_sr"), F.lit(0.0)) - F.coalesce(F.col("strike_rate"), F.lit(0.0)), 1)
    return rows.select(
        "batter",
        "batter_id",
        "matches",
        "runs",
        "balls_faced",
        F.col("strike_rate").alias("career_sr"),
        "rolling_avg_sr",
        "batting_avg",
        "dot_pct",
        "boundary_pct",
        "form_trajectory",
        "impact_score",
        "consistency_label",
        form_delta.alias("form_delta"),
    )


def batter_role(batter_by_match: DataFrame) -> DataFrame:
    """Most frequent (position, team) per exact batter name and its role."""
    pairs = (
        batter_by_match.filter(F.col("batter").isNotNull())
        .groupBy("batter", "batting_position", "team_batting")
        .agg(F.count(F.lit(1)).alias("innings_count"))
    )
    w = Window.partitionBy("batter").orderBy(
        F.col("innings_count").desc(), F.col("batting_position").asc_nulls_last(), F.col("team_batting").asc_nulls_last()
    )
    best = pairs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return best.select("batter", "batting_position", "team_batting", "innings_count", m.batting_role("batting_position").alias("role"))


def batter_milestones_by_name(batter_by_match: DataFrame) -> DataFrame:
    return (
        batter_by_match.filter(F.col("batter").isNotNull())
        .groupBy("batter")
        .agg(
            F.max("runs").alias("highest_score"),
            F.count_if(F.col("runs") >= 100).alias("hundreds"),
            F.count_if((F.col("runs") >= 50) & (F.col("runs") < 100)).alias("fifties"),
            F.sum("fours").alias("fours"),
            F.sum("sixes").alias("sixes"),
        )
    )


def batter_trend(batter_by_match: DataFrame, batter_career: DataFrame, name: str | None = None) -> DataFrame:
    rows = _match_name(batter_by_match, "batter", name, top_scorer_name(batter_career), ignore_case=False)
    return rows.select("match_id", "innings_number", "batter_id", "match_date", "runs", "strike_rate", "opponent").orderBy(
        F.col("match_date").asc_nulls_last(), "match_id", "innings_number"
    )


def batter_phase_split(batter_by_phase: DataFrame, batter_career: DataFrame, name: str | None = None) -> DataFrame:
    rows = _match_name(batter_by_phase, "batter", name, top_scorer_name(batter_career), ignore_case=False)
    return rows.select(
        "batter_id", F.initcap("phase").alias("phase"), "strike_rate", "batting_avg", "dot_pct", "boundary_pct", "matches"
    ).orderBy("batter_id", m.phase_order("phase"))


def bowler_card(bowler_career: DataFrame, name: str | None = None) -> DataFrame:
    rows = _match_name(bowler_career, "bowler", name, top_wicket_taker_name(bowler_career), ignore_case=True)
    return rows.select(
        "bowler",
        "bowler_id",
        "matches",
        "wickets",
        "economy",
        "bowling_avg",
        "bowling_sr",
        "dot_pct",
        "boundary_pct_conceded",
        "form_trajectory",
        "impact_score",
        "rolling_avg_economy",
        "career_avg_economy",
        "economy_vs_career_delta",
    )


def bowler_opponent() -> Column:
    """The other side as the bowling trend shows it: the away team where there is one."""
    return F.coalesce("team_away", "team_home", F.lit(""))


def bowler_trend(bowler_by_match: DataFrame, bowler_career: DataFrame, name: str | None = None) -> DataFrame:
    rows = _match_name(bowler_by_match, "bowler", name, top_wicket_taker_name(bowler_career), ignore_case=False)
    return rows.select(
        "match_id",
        "innings_number",
        "bowler_id",
        "match_date",
        "economy",
        "wickets",
        bowler_opponent().alias("opponent"),
    ).orderBy(F.col("match_date").asc_nulls_last(), "match_id", "innings_number")


def bowler_phase_split(bowler_by_phase: DataFrame, bowler_career: DataFrame, name: str | None = None) -> DataFrame:
    rows = _match_name(bowler_by_phase, "bowler", name, top_wicket_taker_name(bowler_career), ignore_case=False)
    return rows.select(
        "bowler_id",
        F.initcap("phase").alias("phase"),
        "economy",
        "bowling_sr",
        "dot_pct",
        "boundary_pct_conceded",
        "wickets",
        "matches",
    ).orderBy("bowler_id", m.phase_order("phase"))


# ---------------------------------------------------------------- narratives


def _lookup_order() -> list[Column]:
    return [F.abs(F.col("sr_zscore")).desc_nulls_last(), *_asc("player", "player_id")]


def best_narrative_per_name(narratives: DataFrame, entity_type: str) -> DataFrame:
    """For every lower-cased player name of ``entity_type``, the narrated row
    with the largest |z|; the rank limit runs map-side before the shuffle."""
    rows = narratives.filter(F.col("entity_type") == entity_type).withColumn("_key", F.lower("player"))
    w = Window.partitionBy("_key").orderBy(*_lookup_order())
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def narrative_lookup(narratives: DataFrame, name: str | None = None, entity_type: str | None = None) -> DataFrame:
    cols = ["player", "player_id", "recommended_action", "sr_delta", "sr_zscore", "anomaly_type"]
    if name is None or entity_type is None:
        first = narratives.orderBy(*_lookup_order(), F.col("entity_type").asc_nulls_last()).limit(1)
        probe = first.select(F.lower("player").alias("_key"), F.col("entity_type").alias("_et"))
        rows = narratives.join(F.broadcast(probe), (F.lower("player") == F.col("_key")) & (F.col("entity_type") == F.col("_et")))
    else:
        rows = narratives.filter((F.lower("player") == F.lower(F.lit(name))) & (F.col("entity_type") == entity_type))
    return rows.orderBy(*_lookup_order()).limit(1).select(*cols)


def anomaly_feed_filtered(narratives: DataFrame, threshold: float = 0.5, signal: str = "ALL", entity: str = "ALL", k: int = 30) -> DataFrame:
    rows = narratives.filter(F.abs(F.col("sr_zscore")) >= threshold)
    if signal == "HOT":
        rows = rows.filter(F.col("sr_delta") > 0)
    elif signal == "SLUMP":
        rows = rows.filter(F.col("sr_delta") < 0)
    if entity != "ALL":
        rows = rows.filter(F.col("entity_type") == entity)
    order = [F.abs(F.col("sr_zscore")).desc_nulls_last(), *_asc("player", "player_id", "entity_type")]
    return top_k(rows, order, k).select(
        "rank",
        "player",
        "entity_type",
        "anomaly_type",
        "severity",
        F.round("career_metric", 1).alias("career_metric"),
        F.round("recent_metric", 1).alias("recent_metric"),
        F.round("sr_delta", 1).alias("sr_delta"),
        F.round("sr_zscore", 2).alias("sr_zscore"),
        "recommended_action",
    )


def verdict_headline(narratives: DataFrame) -> DataFrame:
    c = F.round("career_metric", 1)
    dl = F.coalesce(F.round("sr_delta", 1), F.lit(0.0))
    z = F.round("sr_zscore", 2)
    pct_change = F.when(c.isNull() | (c == 0), F.lit(0)).otherwise(F.bround(dl / c * 100, 0)).cast("bigint")
    sign = F.when(dl > 0, F.lit("+")).otherwise(F.lit(""))
    headline = F.when(
        F.abs(pct_change) > 2, F.concat(sign, pct_change.cast("string"), F.lit("%"))
    ).otherwise(F.concat(m.fixed(F.abs(F.coalesce(z, F.lit(0.0))), 1), F.lit("σ")))
    label = F.when(F.col("entity_type") == "batter", F.lit("STRIKE RATE")).otherwise(F.lit("ECONOMY"))
    type_label = F.initcap(F.regexp_replace(F.lower("anomaly_type"), "_", " "))
    return narratives.select(
        "player",
        "player_id",
        "entity_type",
        pct_change.alias("pct_change"),
        headline.alias("headline"),
        label.alias("metric_label"),
        type_label.alias("type_label"),
        m.verdict_class(z).alias("verdict_class"),
    )


def form_summary_text(batter_career: DataFrame, narratives: DataFrame) -> DataFrame:
    """Narrated recommendation per career batter, else a templated summary."""
    best = best_narrative_per_name(narratives, "batter").select("_key", F.col("recommended_action").alias("_text"), F.col("sr_zscore").alias("_z"))
    j = batter_career.join(best, F.lower(batter_career["batter"]) == best["_key"], "left")
    template = F.format_string(
        "%s has played %s T20 internationals, scoring %s runs at a career strike rate of %s. Current form is %s.",
        F.col("batter"),
        F.col("matches"),
        F.col("runs"),
        m.fixed("strike_rate", 1, "—"),
        F.lower("form_trajectory"),
    )
    found = F.col("_key").isNotNull()
    return j.select(
        "batter",
        "batter_id",
        F.when(found, F.col("_text")).otherwise(template).alias("text"),
        F.when(found, m.verdict_class(F.round("_z", 2))).otherwise(F.lit("verdict-blue")).alias("verdict_class"),
    )


def bowling_summary_text(bowler_career: DataFrame, narratives: DataFrame) -> DataFrame:
    """Narrated recommendation per career bowler, else a templated summary."""
    best = best_narrative_per_name(narratives, "bowler").select("_key", F.col("recommended_action").alias("_text"), F.col("sr_zscore").alias("_z"))
    j = bowler_career.join(best, F.lower(bowler_career["bowler"]) == best["_key"], "left")
    template = F.format_string(
        "%s has taken %s wickets in %s matches at a career economy of %s (current form: %s). Form trajectory: %s.",
        F.col("bowler"),
        F.col("wickets"),
        F.col("matches"),
        m.fixed("career_avg_economy", 2, "—"),
        m.fixed("rolling_avg_economy", 2, "—"),
        F.lower("form_trajectory"),
    )
    found = F.col("_key").isNotNull()
    return j.select(
        "bowler",
        "bowler_id",
        F.when(found, F.col("_text")).otherwise(template).alias("text"),
        F.when(found, m.verdict_class(F.round("_z", 2))).otherwise(F.lit("verdict-blue")).alias("verdict_class"),
    )


# ---------------------------------------------------------------- head to head


def _default_pair(matchup: DataFrame) -> DataFrame:
    first = matchup.orderBy(F.col("balls").desc(), *_asc("batter", "batter_id", "bowler", "bowler_id")).limit(1)
    return first.select(F.lower("batter").alias("_bat"), F.lower("bowler").alias("_bowl"))


def head_to_head(matchup: DataFrame, batter_name: str | None = None, bowler_name: str | None = None) -> DataFrame:
    if batter_name is None or bowler_name is None:
        probe = _default_pair(matchup)
        rows = matchup.join(F.broadcast(probe), (F.lower("batter") == F.col("_bat")) & (F.lower("bowler") == F.col("_bowl")))
    else:
        rows = matchup.filter(
            (F.lower("batter") == F.lower(F.lit(batter_name))) & (F.lower("bowler") == F.lower(F.lit(bowler_name)))
        )
    sr = F.round("strike_rate", 1)
    return rows.select(
        "batter",
        "bowler",
        "balls",
        "runs",
        "dismissals",
        "matches_faced",
        sr.alias("strike_rate"),
        F.round("batting_avg", 1).alias("batting_avg"),
        F.round("dot_pct", 1).alias("dot_pct"),
        F.round("boundary_pct", 1).alias("boundary_pct"),
        F.round(F.col("dismissal_rate") * 100, 1).alias("dismissal_pct"),
        F.when(sr > 120, F.lit("BATTER ADVANTAGE")).otherwise(F.lit("BOWLER ADVANTAGE")).alias("advantage"),
    )


def matchup_brief(h2h: DataFrame) -> DataFrame:
    sr = m.fixed("strike_rate", 1)
    dp = m.fixed("dismissal_pct", 1)
    batter_side = F.format_string(
        "%s dominates this matchup with a strike rate of %s and only %s%% dismissal rate. "
        "Consider using %s only in non-critical overs, or set a defensive field to limit boundaries.",
        F.col("batter"),
        sr,
        dp,
        F.col("bowler"),
    )
    bowler_side = F.format_string(
        "%s has the upper hand — %s scores at only SR %s with a %s%% dismissal rate. "
        "Deploy %s when %s is new to the crease or in a pressure situation.",
        F.col("bowler"),
        F.col("batter"),
        sr,
        dp,
        F.col("bowler"),
        F.col("batter"),
    )
    brief = F.when(F.col("advantage") == "BATTER ADVANTAGE", batter_side).otherwise(bowler_side)
    return h2h.select("batter", "bowler", brief.alias("brief"))


def dangermen(matchup: DataFrame, min_balls: int = 12, k: int = 6) -> DataFrame:
    """Per batter name, the k bowlers with the highest dismissal rate.  The
    row_number limit is applied map-side (partial window group limit) before
    the shuffle, so a batter facing thousands of bowlers ships only k rows
    per task."""
    rows = matchup.filter((F.col("balls") >= min_balls) & F.col("batter").isNotNull())
    # batter_id last: namesakes with different ids can face the same bowler.
    w = Window.partitionBy("batter").orderBy(F.col("dismissal_rate").desc_nulls_last(), *_asc("bowler", "bowler_id", "batter_id"))
    top = rows.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    dismissal_pct = F.round(F.col("dismissal_rate") * 100, 1)
    return top.select(
        "batter",
        "rank",
        "bowler",
        "bowler_id",
        "balls",
        "runs",
        "dismissals",
        F.round("strike_rate", 1).alias("sr"),
        F.round("dot_pct", 1).alias("dot_pct"),
        dismissal_pct.alias("dismissal_pct"),
        (dismissal_pct > 10).alias("danger"),
    )


def trend_bands(batter_by_match: DataFrame, batter_career: DataFrame, band: float = 15.0) -> DataFrame:
    base = batter_career.select("batter", "batter_id", F.col("strike_rate").alias("baseline"))
    j = batter_by_match.join(base, on=["batter", "batter_id"], how="inner")
    sr, b = F.col("strike_rate"), F.col("baseline")
    label = (
        F.when((b <= 0) | b.isNull() | sr.isNull(), F.lit("normal"))
        .when(sr >= b + band, F.lit("hot"))
        .when(sr <= b - band, F.lit("slump"))
        .otherwise(F.lit("normal"))
    )
    return j.select("batter", "batter_id", "match_id", "innings_number", "strike_rate", "baseline", label.alias("band"))
