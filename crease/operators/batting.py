"""Batting rollups: per innings, per career, per phase, per season and per
batter-bowler pair, plus rolling and recent form.

All aggregates are hash aggregations with map-side partial aggregation, so a
prolific batter (or the null-id group) is combined inside each map task before
the shuffle and never lands as raw balls on one reducer.  Windows are
never group a whole player: rolling form numbers innings with a distributed
sort and averages small (player, position) groups, and recent form ranks
distinct (player, date) pairs with a map-side rank limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease import config
from crease.functions import metrics as m
from crease.operators.ordering import latest_means, rolling_over_rows

# Grouping of one batter innings; nulls group together.
INNINGS_KEYS = [
    "batter",
    "batter_id",
    "match_id",
    "match_date",
    "season",
    "innings_number",
    "team_batting",
    "team_home",
    "team_away",
    "match_winner",
    "venue",
]
PLAYER = ["batter", "batter_id"]

BY_MATCH_COLUMNS = INNINGS_KEYS + [
    "runs",
    "balls_faced",
    "dot_balls",
    "boundaries",
    "fours",
    "sixes",
    "is_out",
    "dismissal_kind",
    "batting_position",
    "strike_rate",
    "dot_pct",
    "boundary_pct",
    "opponent",
]


def legal_balls(silver: DataFrame) -> DataFrame:
    """Balls that count for a batter: wides and no-balls never do."""
    return silver.filter(F.col("is_legal"))


def _own_dismissal() -> F.Column:
    return F.col("is_wicket") & (F.col("player_out") == F.col("batter"))


def innings_rows(silver: DataFrame) -> DataFrame:
    """One row per batter innings with the public columns plus
    ``dismissal_balls`` (balls on which the batter was out), which career
    totals need because an innings row caps dismissals at one."""
    own = _own_dismissal()
    # Spark sorts all balls to find the largest text; so they are first added up by kind of dismissal, by hashing alone.
    by_kind = legal_balls(silver).groupBy(*INNINGS_KEYS, F.when(own, F.col("wicket_kind")).alias("_kind")).agg(
        F.sum("runs_batter").alias("runs"),
        F.count(F.lit(1)).alias("balls_faced"),
        F.count_if("is_dot_ball").alias("dot_balls"),
        F.count_if("is_boundary").alias("boundaries"),
        F.count_if("is_four").alias("fours"),
        F.count_if("is_six").alias("sixes"),
        F.min("batting_position").alias("batting_position"),
        F.count_if(own).alias("dismissal_balls"),
    )
    agg = by_kind.groupBy(*INNINGS_KEYS).agg(
        *[F.sum(c).alias(c) for c in ["runs", "balls_faced", "dot_balls", "boundaries", "fours", "sixes"]],
        F.max(F.when(F.col("dismissal_balls") > 0, 1).otherwise(0)).cast("int").alias("is_out"),
        F.max("_kind").alias("dismissal_kind"),
        F.min("batting_position").cast("int").alias("batting_position"),
        F.sum("dismissal_balls").alias("dismissal_balls"),
    )
    return agg.withColumns(
        {
            "strike_rate": m.strike_rate("runs", "balls_faced"),
            "dot_pct": m.pct("dot_balls", "balls_faced"),
            "boundary_pct": m.pct("boundaries", "balls_faced"),
            "opponent": F.when(F.col("team_batting") == F.col("team_home"), F.col("team_away")).otherwise(F.col("team_home")),
        }
    )


def by_match(silver: DataFrame) -> DataFrame:
    """Batter innings table (24 columns)."""
    return innings_rows(silver).select(*BY_MATCH_COLUMNS)


def match_distribution(innings: DataFrame) -> DataFrame:
    """Mean and sample spread of innings strike rates, mean boundary share."""
    return innings.groupBy(*PLAYER).agg(
        F.avg("strike_rate").alias("career_avg_sr"),
        F.stddev_samp("strike_rate").alias("career_stddev_sr"),
        F.avg("boundary_pct").alias("career_avg_boundary_pct"),
    )


def milestones(innings: DataFrame) -> DataFrame:
    """Highest score, hundreds and fifties (100 is a hundred, never a fifty)."""
    return innings.groupBy(*PLAYER).agg(
        F.max("runs").alias("highest_score"),
        F.count_if(F.col("runs") >= 100).alias("hundreds"),
        F.count_if(F.col("runs").between(50, 99)).alias("fifties"),
    )


# Columns that break ties left by (date, match, innings, name): rows that
# repeat an innings with different match fields still get one fixed order.
TIE_BREAKERS = ["season", "team_batting", "team_home", "team_away", "match_winner", "venue"]


def form_order(player_col: str, tie_breakers: list[str]) -> list[F.Column]:
    """Innings order inside a player id: date (unknown dates first), then
    match, innings and name, then the remaining innings columns."""
    return [F.col(k).asc_nulls_first() for k in latest_order(player_col, tie_breakers)]


def latest_order(player_col: str, tie_breakers: list[str]) -> list[str]:
    """Columns of :func:`form_order`."""
    return ["match_date", "match_id", "innings_number", player_col] + tie_breakers


def latest_form(
    innings: DataFrame, id_col: str, player_col: str, metrics: dict[str, str], rows: int, tie_breakers: list[str] = TIE_BREAKERS
) -> DataFrame:
    """Rolling means at each player id's latest innings, from its last ``rows`` innings alone."""
    return latest_means(innings.filter(F.col(id_col).isNotNull()), id_col, latest_order(player_col, tie_breakers), metrics, rows)


def rolling_with_rank(
    df: DataFrame, id_col: str, player_col: str, metrics: dict[str, str], rows: int, tie_breakers: list[str] = TIE_BREAKERS
) -> DataFrame:
    """Rolling means over the current and previous ``rows - 1`` innings of a
    player id, and match_rank counting back from the latest innings.  Built
    so that one id with a huge share of the innings never lands in one task
    (see :func:`crease.operators.ordering.rolling_over_rows`)."""
    order = form_order(player_col, tie_breakers)
    return rolling_over_rows(df, id_col, "match_date", order[1:], metrics, rows)


def rolling_form(innings: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Rolling mean strike rate and boundary share over the current and the
    previous nine innings of a batter id, with match_rank 1 on the latest."""
    metrics = {"rolling_avg_sr": "strike_rate", "rolling_avg_boundary_pct": "boundary_pct"}
    rows = innings.filter(F.col("batter_id").isNotNull()).select(
        "batter", "batter_id", "match_id", "innings_number", "match_date", "strike_rate", "boundary_pct", *TIE_BREAKERS
    )
    out = rolling_with_rank(rows, "batter_id", "batter", metrics, t.rolling_rows)
    return out.select(
        "batter",
        "batter_id",
        "match_id",
        "innings_number",
        "match_date",
        "strike_rate",
        "boundary_pct",
        "rolling_avg_sr",
        "rolling_avg_boundary_pct",
        "match_rank",
    )


def recent_rows(innings: DataFrame, name_col: str, dates: int) -> DataFrame:
    """Innings on each player name's ``dates`` most recent match dates
    (unknown dates last).  Distinct (name, date) pairs are ranked, with the
    rank limit applied map-side, and the innings are kept by a semi join on
    (name, date), so a name with thousands of innings is never gathered into
    one task."""
    pairs = innings.select(name_col, "match_date").distinct()
    w = Window.partitionBy(name_col).orderBy(F.col("match_date").desc_nulls_last())
    top = pairs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= dates).select(
        F.col(name_col).alias("_name"), F.col("match_date").alias("_date")
    )
    cond = innings[name_col].eqNullSafe(top["_name"]) & innings["match_date"].eqNullSafe(top["_date"])
    return innings.join(top, cond, "left_semi")


def recent_form(innings: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Totals and mean rates over innings on a batter name's ten most recent
    match dates (equal dates share a rank, so more than ten rows can count)."""
    return recent_totals(recent_rows(innings, "batter", t.recent_dates))


def recent_totals(recent: DataFrame) -> DataFrame:
    """Totals and mean rates of each batter over innings that are all recent."""
    agg = recent.groupBy(*PLAYER).agg(
        F.sum("runs").alias("recent_runs"),
        F.sum("balls_faced").alias("recent_balls"),
        F.sum("dot_balls").alias("recent_dots"),
        F.sum("boundaries").alias("recent_boundaries"),
        F.sum("is_out").cast("bigint").alias("recent_dismissals"),
        F.count(F.lit(1)).alias("recent_matches"),
        F.avg("strike_rate").alias("recent_sr"),
        F.avg("dot_pct").alias("recent_dot_pct"),
    )
    return agg.withColumn("recent_avg", m.batting_average("recent_runs", "recent_dismissals"))


CAREER_COLUMNS = [
    "batter",
    "batter_id",
    "matches",
    "innings",
    "runs",
    "balls_faced",
    "dismissals",
    "dot_balls",
    "boundaries",
    "fours",
    "sixes",
    "debut_date",
    "last_match_date",
    "career_avg_sr",
    "career_stddev_sr",
    "career_avg_boundary_pct",
    "rolling_avg_sr",
    "rolling_avg_boundary_pct",
    "highest_score",
    "hundreds",
    "fifties",
    "strike_rate",
    "batting_avg",
    "dot_pct",
    "boundary_pct",
    "not_outs",
    "consistency_score",
    "consistency_label",
    "form_vs_career_delta",
    "form_trajectory",
    "impact_score",
]
# Columns that stay null for players without id or name.
NEED_ID = ["career_avg_sr", "career_stddev_sr", "career_avg_boundary_pct", "highest_score", "hundreds", "fifties"]

# Career totals and the innings columns they add up; the rate whose mean and spread a career keeps.
SUMS = {
    "runs": "runs",
    "balls_faced": "balls_faced",
    "dismissals": "dismissal_balls",
    "dot_balls": "dot_balls",
    "boundaries": "boundaries",
    "fours": "fours",
    "sixes": "sixes",
}
INNINGS, RATE, MEAN_RATE, RATE_SPREAD = "innings", "strike_rate", "career_avg_sr", "career_stddev_sr"
REGISTRY_COLUMNS = ["unique_name", "key_cricinfo", "key_cricketarchive", "cricinfo_url"]


def career_core(innings: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Career batting totals, rates, consistency, form and impact, without
    registry columns, for batters with at least ``min_batter_innings``.

    Totals, the strike-rate distribution and milestones share one grouping
    key, so they come from one aggregation instead of three joined ones.
    The per-player side tables match on (name, id) with plain equality, so a
    null id or name matches nothing and those columns are null; form matches
    on the id alone.
    """
    per_player = innings.groupBy(*PLAYER).agg(
        F.countDistinct("match_id").alias("matches"),
        F.countDistinct("match_id", "innings_number").alias(INNINGS),
        *[F.sum(source).alias(name) for name, source in SUMS.items()],
        F.min("match_date").alias("debut_date"),
        F.max("match_date").alias("last_match_date"),
        F.avg(RATE).alias(MEAN_RATE),
        F.stddev_samp(RATE).alias(RATE_SPREAD),
        F.avg("boundary_pct").alias("career_avg_boundary_pct"),
        F.max("runs").alias("highest_score"),
        F.count_if(F.col("runs") >= 100).alias("hundreds"),
        F.count_if(F.col("runs").between(50, 99)).alias("fifties"),
    )
    return with_form(career_rates(per_player, t), current_form(innings, t), t).select(*CAREER_COLUMNS)


def career_rates(totals: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Rates, consistency and impact from career totals; columns of single players are null without id or name."""
    has_id = F.col("batter_id").isNotNull() & F.col("batter").isNotNull()
    known = {c: F.when(has_id, F.col(c)) for c in NEED_ID if c in totals.columns}
    return (
        totals.filter(F.col(INNINGS) >= t.min_batter_innings)
        .withColumns(known)
        .withColumns(
            {
                "strike_rate": m.strike_rate("runs", "balls_faced"),
                "batting_avg": m.batting_average("runs", "dismissals"),
                "dot_pct": m.pct("dot_balls", "balls_faced"),
                "boundary_pct": m.pct("boundaries", "balls_faced"),
                "not_outs": F.col("innings") - F.col("dismissals"),
                "consistency_score": m.consistency_score("career_stddev_sr", "career_avg_sr"),
            }
        )
        .withColumns(
            {
                "consistency_label": m.consistency_label("consistency_score"),
                "impact_score": m.batter_impact("strike_rate", "batting_avg", "boundary_pct", "dot_pct"),
            }
        )
    )


def current_form(innings: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Rolling strike rate and boundary share at each batter id's latest innings."""
    return latest_form(innings, "batter_id", "batter", {"rolling_avg_sr": "strike_rate", "rolling_avg_boundary_pct": "boundary_pct"}, t.rolling_rows)


def with_form(careers: DataFrame, form: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Careers with the current form of their batter id and how it compares."""
    delta = F.round(F.col("rolling_avg_sr") - F.col("career_avg_sr"), 2)
    joined = careers.join(form, on="batter_id", how="left").withColumn("form_vs_career_delta", delta)
    return joined.withColumn("form_trajectory", m.batting_trajectory("form_vs_career_delta", t.form_band))


def attach_registry(df: DataFrame, registry: DataFrame, id_col: str) -> DataFrame:
    """Left join of registry keys on an exact id match; the registry is a
    dimension, so AQE turns this into a broadcast join when its measured
    size is small and keeps a sort-merge join otherwise."""
    reg = registry.select(F.col("player_id").alias(id_col), *REGISTRY_COLUMNS)
    return df.join(reg, on=id_col, how="left").select(*df.columns, *REGISTRY_COLUMNS)


def career(innings: DataFrame, registry: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Career batting table with registry keys (35 columns)."""
    return attach_registry(career_core(innings, t), registry, "batter_id")


def by_phase(silver: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Batting per phase; dismissals are every wicket on the batter's balls."""
    agg = legal_balls(silver).groupBy(*PLAYER, "phase").agg(
        F.countDistinct("match_id").alias("matches"),
        F.sum("runs_batter").alias("runs"),
        F.count(F.lit(1)).alias("balls_faced"),
        F.count_if("is_wicket").alias("dismissals"),
        F.count_if("is_dot_ball").alias("dot_balls"),
        F.count_if("is_boundary").alias("boundaries"),
        F.count_if("is_four").alias("fours"),
        F.count_if("is_six").alias("sixes"),
    ).filter(F.col("balls_faced") >= t.min_phase_balls)
    return agg.withColumns(
        {
            "strike_rate": m.strike_rate("runs", "balls_faced"),
            "batting_avg": m.batting_average("runs", "dismissals"),
            "dot_pct": m.pct("dot_balls", "balls_faced"),
            "boundary_pct": m.pct("boundaries", "balls_faced"),
        }
    )


def phase_momentum(silver: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Per batter, phase and season, with a rolling three-season strike rate
    over the seasons that passed the ball threshold (text order of season)."""
    agg = legal_balls(silver).groupBy(*PLAYER, "phase", "season").agg(
        F.countDistinct("match_id").alias("matches"),
        F.sum("runs_batter").alias("runs"),
        F.count(F.lit(1)).alias("balls_faced"),
        F.count_if("is_boundary").alias("boundaries"),
        F.count_if("is_six").alias("sixes"),
        F.count_if("is_dot_ball").alias("dot_balls"),
    ).filter(F.col("balls_faced") >= t.min_momentum_balls)
    rated = agg.withColumns(
        {
            "strike_rate": m.strike_rate("runs", "balls_faced"),
            "boundary_pct": m.pct("boundaries", "balls_faced"),
            "dot_pct": m.pct("dot_balls", "balls_faced"),
        }
    )
    # Rows without an id get no rolling value, so they need not meet in one group.
    group = F.coalesce("batter_id", F.concat_ws("|", F.lit("no id"), "batter", "season"))
    w = Window.partitionBy(group, "phase").orderBy("season", "batter").rowsBetween(-(t.momentum_seasons - 1), Window.currentRow)
    rolling = F.when(F.col("batter_id").isNotNull(), F.round(F.avg("strike_rate").over(w), 2))
    return rated.withColumn("rolling_3season_sr", rolling)


def matchup(silver: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Batter against bowler on legal balls; dismissals credited to the bowler."""
    agg = legal_balls(silver).groupBy(*PLAYER, "bowler", "bowler_id").agg(
        F.count(F.lit(1)).alias("balls"),
        F.sum("runs_batter").alias("runs"),
        F.count_if("is_bowler_wicket").alias("dismissals"),
        F.count_if("is_dot_ball").alias("dot_balls"),
        F.count_if("is_boundary").alias("boundaries"),
        F.count_if("is_six").alias("sixes"),
        F.countDistinct("match_id").alias("matches_faced"),
    ).filter(F.col("balls") >= t.min_matchup_balls)
    return agg.withColumns(
        {
            "strike_rate": m.strike_rate("runs", "balls"),
            "batting_avg": m.batting_average("runs", "dismissals"),
            "dot_pct": m.pct("dot_balls", "balls"),
            "boundary_pct": m.pct("boundaries", "balls"),
            "dismissal_rate": m.ratio("dismissals", "balls", None, 4),
        }
    )


def vs_team(innings: DataFrame) -> DataFrame:
    """Batting record of each batter against each opponent team."""
    agg = innings.groupBy(*PLAYER, "opponent").agg(
        F.count(F.lit(1)).alias("innings"),
        F.sum("runs").alias("runs"),
        F.sum("balls_faced").alias("balls_faced"),
        F.sum("is_out").cast("bigint").alias("dismissals"),
    )
    return agg.withColumns(
        {
            "strike_rate": m.strike_rate("runs", "balls_faced"),
            "batting_avg": m.batting_average("runs", "dismissals"),
        }
    )
