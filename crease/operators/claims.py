"""Numbers that model replies state about players, checked against the players' data.

An alert whose narrative states a number that the data does not hold is held back for review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ["career_metric", "recent_metric", "sr_delta", "sr_zscore", "career_dot_pct", "recent_dot_pct", "dot_delta", "recent_matches", "career_matches"]
KEY = ["player", "player_id", "entity_type"]
HELD = "HELD"
_DECIMALS = 10
# A letter before, if any, the number, and a letter after, which is looked at but not taken.
_NUMBER = r"(\p{L}?)([0-9]++(?:\.[0-9]++)?+)(?=(\p{L}?))"


def stated_numbers(text: str) -> F.Column:
    """Numbers in a text, as written; those that touch a letter ('T20', '2nd') are parts of words."""
    parts = [F.regexp_extract_all(text, F.lit(_NUMBER), F.lit(i)) for i in (1, 2, 3)]
    found = F.arrays_zip(parts[0].alias("before"), parts[1].alias("number"), parts[2].alias("after"))
    return F.transform(F.filter(found, lambda n: (n["before"] == "") & (n["after"] == "")), lambda n: n["number"])


def _supported(number: F.Column, values: F.Column) -> F.Column:
    """Whether one of ``values``, rounded half up to as many decimals as ``number`` shows, equals it."""
    shown = F.when(F.contains(number, F.lit(".")), F.length(F.substring_index(number, ".", -1))).otherwise(0)
    scale = F.element_at(F.array(*[F.lit(10**k).cast("decimal(11,0)") for k in range(_DECIMALS + 1)]), F.least(shown, F.lit(_DECIMALS)) + 1)
    wanted = number.try_cast(f"decimal(30,{_DECIMALS})") * scale
    return F.coalesce(F.exists(values, lambda v: F.floor(v * scale + F.lit(0.5).cast("decimal(2,1)")) == wanted), F.lit(False))


def check_numbers(decided: DataFrame, feed: DataFrame) -> DataFrame:
    """One row for each routed player with a narrative: player, player_id, entity_type, numbers, unsupported, decision.

    ``decided`` holds action_taken and ai_narrative, ``feed`` the players' metrics.
    Signs do not count, and metrics that are null support nothing."""
    values = F.array_compact(F.array(*[F.abs(F.col(c)).cast("decimal(20,10)") for c in METRICS]))
    metrics = feed.select(*KEY, values.alias("values"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in KEY]
    rows = decided.filter("ai_narrative is not null").alias("a").join(metrics.alias("b"), same, "left")
    rows = rows.select(*[f"a.{c}" for c in KEY], "action_taken", "values", stated_numbers("ai_narrative").alias("stated"))
    missing = F.filter("stated", lambda n: ~_supported(n, F.coalesce("values", F.array().cast("array<decimal(20,10)>"))))
    checked = rows.withColumn("unsupported", missing)
    decision = F.when((F.col("action_taken") == "ALERT") & (F.size("unsupported") > 0), HELD).otherwise(F.col("action_taken"))
    return checked.select(*KEY, F.size("stated").cast("long").alias("numbers"), "unsupported", decision.alias("decision"))
