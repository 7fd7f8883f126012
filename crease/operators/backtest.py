"""Replaying the anomaly feed at each month's end, to see whether flagged changes of form lasted.

Career values at a month's end are running sums over the months before it.  An innings
is dealt only to the month ends at which it is among the player's recent ones, or among
the next ones after a flag.  Names and ids carry that date, so the ordinary rating, form
and scoring steps treat a player at two dates as two players, and one pass covers all months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease import config
from crease.operators import anomaly, batting, bowling
from crease.operators.careers import totals_on_days

COLUMNS = [
    "as_of", "player", "player_id", "entity_type", "anomaly_type", "severity", "career_metric", "recent_metric", "sr_delta",
    "sr_zscore", "career_dot_pct", "recent_dot_pct", "dot_delta", "next_innings", "next_metric", "next_dot_pct", "lasted",
]


def _month_ends(dates: DataFrame, order) -> DataFrame:
    """``dates`` with ``as_of``, the month's last day, on a player's last date of each month."""
    month = F.last_day("match_date")
    return dates.withColumn("as_of", F.when(~month.eqNullSafe(F.last_day(F.lead("match_date").over(order))), month))


def _replay(innings: DataFrame, role: str, metric: str, tie_breakers: list[str], t: config.Thresholds) -> DataFrame:
    steps, scores = (batting, anomaly.batter_scores) if role == "batter" else (bowling, anomaly.bowler_scores)
    name, id_col = steps.PLAYER
    dated = innings.filter(F.col(name).isNotNull() & F.col("match_date").isNotNull())
    known = dated.filter(F.col(id_col).isNotNull())

    def at_date(df: DataFrame, date: str) -> DataFrame:
        return df.withColumns({c: F.concat(F.col(date).cast("string"), F.lit("|"), F.col(c)) for c in (name, id_col)})

    months = known.withColumns({"since": F.last_day("match_date"), "until": F.lit(None).cast("date")})
    career = steps.career_rates(at_date(totals_on_days(months, steps), "day"), t)

    # A date is recent at the month ends that fall on it or on the name's next dates.
    by_name = Window.partitionBy(name).orderBy("match_date")
    dates = _month_ends(dated.select(name, "match_date").distinct(), by_name)
    seen = dates.withColumn("as_of", F.collect_list("as_of").over(by_name.rowsBetween(0, t.recent_dates - 1)))
    recent = dated.join(seen.withColumn("as_of", F.explode("as_of")), [name, "match_date"])
    feed = scores(steps.recent_totals(at_date(recent, "as_of")), career, "", t).filter("anomaly_flag")
    flagged = feed.withColumns(
        {"as_of": F.substring("player", 1, 10).cast("date"), "player": F.expr("substring(player, 12)"), "player_id": F.expr("substring(player_id, 12)")}
    )

    # Innings follow a month end if fewer than ``rolling_rows`` lie between; whole dates first, then the rows of the last one.
    key = ["as_of", "player", "player_id"]
    rows = known.select(F.col(name).alias("player"), F.col(id_col).alias("player_id"), "match_date", "match_id", "innings_number", metric, "dot_pct", *tie_breakers)
    by_player = Window.partitionBy("player", "player_id").orderBy("match_date")
    dates = _month_ends(rows.groupBy("player", "player_id", "match_date").agg(F.count("*").alias("_rows")), by_player)
    dates = dates.withColumn("_upto", F.sum("_rows").over(by_player.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    end = F.when(F.col("as_of").isNotNull(), F.struct("as_of", "_upto"))
    before = dates.withColumn("_ends", F.collect_list(end).over(by_player.rowsBetween(-t.rolling_rows, -1))).withColumn("_end", F.explode("_ends"))
    before = before.filter(F.col("_upto") - F.col("_rows") - F.col("_end._upto") < t.rolling_rows).select("player", "player_id", "match_date", "_end.as_of")
    later = rows.join(before.join(flagged.select(*key), key, "left_semi"), ["player", "player_id", "match_date"])
    order = Window.partitionBy(*key).orderBy(*batting.form_order("player", tie_breakers))
    following = later.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= t.rolling_rows).groupBy(*key)
    following = following.agg(F.count("*").alias("next_innings"), F.avg(metric).alias("next_metric"), F.avg("dot_pct").alias("next_dot_pct"))
    return flagged.join(following, key, "left").withColumn("next_innings", F.coalesce("next_innings", F.lit(0)))


def replay(batter_innings: DataFrame, bowler_innings: DataFrame, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """One row for each month end and player flagged then, with the means of the next ``rolling_rows`` innings.

    ``lasted`` tells whether they stayed on the same side of the career value as
    the recent form; it is null without later innings."""
    both = _replay(batter_innings, "batter", "strike_rate", batting.TIE_BREAKERS, t).unionByName(
        _replay(bowler_innings, "bowler", "economy", bowling.TIE_BREAKERS, t)
    )
    dots = F.col("anomaly_type").startswith("DOT_")
    career, recent, after = (F.when(dots, F.col(f"{x}_dot_pct")).otherwise(F.col(f"{x}_metric")) for x in ("career", "recent", "next"))
    lasted = (after != career) & (F.signum(after - career) == F.signum(recent - career))
    return both.withColumn("lasted", lasted).select(*COLUMNS)
