"""Bowling rollups: per innings, per career and per phase, plus rolling and
recent economy.

Bowling counts every silver ball (wides and no-balls included) but only legal
balls as balls bowled; runs conceded exclude byes and leg-byes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease import config
from crease.functions import metrics as m
from crease.operators.batting import attach_registry, latest_form, recent_rows, rolling_with_rank

INNINGS_KEYS = [
    "bowler",
    "bowler_id",
    "match_id",
    "match_date",
    "season",
    "innings_number",
    "team_home",
    "team_away",
    "venue",
]
PLAYER = ["bowler", "bowler_id"]
TIE_BREAKERS = ["season", "team_home", "team_away", "venue"]


def _ball_counts() -> list[F.Column]:
    return [
        F.count_if("is_legal").alias("balls_bowled"),
        F.sum("runs_for_bowler").alias("runs_conceded"),
        F.count_if("is_bowler_wicket").alias("wickets"),
        F.count_if("is_dot_ball").alias("dot_balls"),
        F.count_if("is_boundary").alias("boundaries_conceded"),
    ]


def by_match(silver: DataFrame) -> DataFrame:
    """One row per bowler innings (19 columns)."""
    agg = silver.groupBy(*INNINGS_KEYS).agg(
        *_ball_counts(),
        F.count_if("is_wide").alias("wides"),
        F.count_if("is_noball").alias("noballs"),
    )
    return agg.withColumns(
        {
            "overs": m.overs_decimal("balls_bowled"),
            "economy": m.economy("runs_conceded", "balls_bowled"),
            "dot_pct": m.pct("dot_balls", "balls_bowled"),
        }
    )


def match_distribution(innings: DataFrame) -> DataFrame:
    """Mean and sample spread of innings economy rates (nulls ignored)."""
    return innings.groupBy(*PLAYER).agg(
        F.avg("economy").alias("career_avg_economy"),
        F.stddev_samp("economy").alias("career_stddev_economy"),
    )


def rolling_form(innings: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Rolling mean economy over the current and previous nine innings of a
    bowler id, with match_rank 1 on the latest innings."""
    rows = innings.filter(F.col("bowler_id").isNotNull()).select(
        "bowler", "bowler_id", "match_id", "innings_number", "match_date", "economy", *TIE_BREAKERS
    )
    out = rolling_with_rank(rows, "bowler_id", "bowler", {"rolling_avg_economy": "economy"}, t.rolling_rows, TIE_BREAKERS)
    return out.select("bowler", "bowler_id", "match_id", "innings_number", "match_date", "economy", "rolling_avg_economy", "match_rank")


def recent_form(innings: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Innings count, mean economy and dot share, and wickets over a bowler
    name's ten most recent match dates (ties share a rank)."""
    return recent_totals(recent_rows(innings, "bowler", t.recent_dates))


def recent_totals(recent: DataFrame) -> DataFrame:
    """Counts and mean rates of each bowler over innings that are all recent."""
    return recent.groupBy(*PLAYER).agg(
        F.count(F.lit(1)).alias("recent_matches"),
        F.avg("economy").alias("recent_economy"),
        F.avg("dot_pct").alias("recent_dot_pct"),
        F.sum("wickets").alias("recent_wickets"),
    )


CAREER_COLUMNS = [
    "bowler",
    "bowler_id",
    "matches",
    "innings_bowled",
    "balls_bowled",
    "runs_conceded",
    "wickets",
    "dot_balls",
    "boundaries_conceded",
    "wides",
    "noballs",
    "debut_date",
    "last_match_date",
    "career_avg_economy",
    "career_stddev_economy",
    "rolling_avg_economy",
    "overs_bowled",
    "economy",
    "bowling_avg",
    "bowling_sr",
    "dot_pct",
    "boundary_pct_conceded",
    "economy_vs_career_delta",
    "form_trajectory",
    "impact_score",
]


# Career totals and the innings columns they add up; the rate whose mean and spread a career keeps.
SUMS = {c: c for c in ("balls_bowled", "runs_conceded", "wickets", "dot_balls", "boundaries_conceded", "wides", "noballs")}
INNINGS, RATE, MEAN_RATE, RATE_SPREAD = "innings_bowled", "economy", "career_avg_economy", "career_stddev_economy"


def career_core(innings: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Career bowling table without registry columns, for bowlers with at
    least ``min_bowler_balls`` legal balls.  Counts add up from the innings
    rows, so totals and the economy distribution come from one aggregation."""
    per_player = innings.groupBy(*PLAYER).agg(
        F.countDistinct("match_id").alias("matches"),
        F.countDistinct("match_id", "innings_number").alias(INNINGS),
        *[F.sum(source).alias(name) for name, source in SUMS.items()],
        F.min("match_date").alias("debut_date"),
        F.max("match_date").alias("last_match_date"),
        F.avg(RATE).alias(MEAN_RATE),
        F.stddev_samp(RATE).alias(RATE_SPREAD),
    )
    return with_form(career_rates(per_player, t), current_form(innings, t), t).select(*CAREER_COLUMNS)


def career_rates(totals: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Rates and impact from career totals; the economy distribution is null without id or name."""
    has_id = F.col("bowler_id").isNotNull() & F.col("bowler").isNotNull()
    return (
        totals.filter(F.col("balls_bowled") >= t.min_bowler_balls)
        .withColumns({c: F.when(has_id, F.col(c)) for c in (MEAN_RATE, RATE_SPREAD)})
        .withColumns(
            {
                "overs_bowled": m.overs_decimal("balls_bowled"),
                "economy": m.economy("runs_conceded", "balls_bowled"),
                "bowling_avg": m.per_wicket("runs_conceded", "wickets"),
                "bowling_sr": m.per_wicket("balls_bowled", "wickets"),
                "dot_pct": m.pct("dot_balls", "balls_bowled"),
                "boundary_pct_conceded": m.pct("boundaries_conceded", "balls_bowled"),
            }
        )
        .withColumn("impact_score", m.bowler_impact("economy", "wickets", "overs_bowled", "dot_pct", "boundary_pct_conceded"))
    )


def current_form(innings: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Rolling economy at each bowler id's latest innings."""
    return latest_form(innings, "bowler_id", "bowler", {"rolling_avg_economy": "economy"}, t.rolling_rows, TIE_BREAKERS)


def with_form(careers: DataFrame, form: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Careers with the current form of their bowler id and how it compares."""
    delta = F.round(F.col("rolling_avg_economy") - F.col("career_avg_economy"), 2)
    joined = careers.join(form, on="bowler_id", how="left").withColumn("economy_vs_career_delta", delta)
    return joined.withColumn("form_trajectory", m.bowling_trajectory("economy_vs_career_delta", t.economy_band))


def career(innings: DataFrame, registry: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Career bowling table with registry keys (29 columns)."""
    return attach_registry(career_core(innings, t), registry, "bowler_id")


def by_phase(silver: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Bowling per phase for bowlers with enough legal balls in it."""
    agg = silver.groupBy(*PLAYER, "phase").agg(F.countDistinct("match_id").alias("matches"), *_ball_counts()).filter(
        F.col("balls_bowled") >= t.min_phase_balls
    )
    return agg.withColumns(
        {
            "economy": m.economy("runs_conceded", "balls_bowled"),
            "bowling_sr": m.per_wicket("balls_bowled", "wickets"),
            "dot_pct": m.pct("dot_balls", "balls_bowled"),
            "boundary_pct_conceded": m.pct("boundaries_conceded", "balls_bowled"),
        }
    )


def opponents(silver: DataFrame) -> DataFrame:
    """Each bowler innings with the side actually bowled to (the batting
    team of those balls) next to the away-team value older reports showed."""
    agg = silver.groupBy(*PLAYER, "match_id", "innings_number").agg(
        F.min("team_batting").alias("opponent"),
        F.min("team_away").alias("_away"),
        F.min("team_home").alias("_home"),
        F.count_if("is_legal").alias("balls_bowled"),
    )
    return agg.select(
        *PLAYER,
        "match_id",
        "innings_number",
        "opponent",
        F.coalesce("_away", "_home", F.lit("")).alias("reference_opponent"),
        "balls_bowled",
    )


def wicket_kinds(silver: DataFrame, not_credited: tuple[str, ...] = config.NOT_BOWLER_CREDITED) -> DataFrame:
    """Wickets on each bowler's balls by kind and whether the kind is credited."""
    agg = silver.filter(F.col("is_wicket")).groupBy(*PLAYER, "wicket_kind").agg(F.count(F.lit(1)).alias("wickets"))
    return agg.withColumn("credited", ~F.col("wicket_kind").isin(*not_credited))



def spells(silver: DataFrame) -> DataFrame:
    """Spells: runs of overs bowled by the same bowler in an innings with no
    over by that bowler skipped in between (a bowler normally bowls every
    other over, so consecutive spell overs are two apart).

    Gaps and islands over one row per (innings, bowler, over): a spell starts
    where the previous over of that bowler is more than two overs earlier.
    The windows are per (innings, bowler), so the largest group is the overs
    of one bowler in one innings."""
    overs = silver.groupBy("match_id", "innings_number", *PLAYER, "over_number").agg(
        F.count_if("is_legal").alias("balls"),
        F.sum("runs_for_bowler").alias("runs"),
        F.count_if("is_bowler_wicket").alias("wickets"),
    )
    w = Window.partitionBy("match_id", "innings_number", *PLAYER).orderBy("over_number")
    starts = overs.withColumn(
        "_start", F.coalesce(F.col("over_number") - F.lag("over_number").over(w) > 2, F.lit(True)).cast("int")
    )
    numbered = starts.withColumn(
        "spell_number", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    agg = numbered.groupBy("match_id", "innings_number", *PLAYER, "spell_number").agg(
        F.min("over_number").alias("first_over"),
        F.max("over_number").alias("last_over"),
        F.count(F.lit(1)).alias("overs"),
        F.sum("balls").alias("balls"),
        F.sum("runs").alias("runs"),
        F.sum("wickets").alias("wickets"),
    )
    return agg.withColumn("economy", m.economy("runs", "balls"))
