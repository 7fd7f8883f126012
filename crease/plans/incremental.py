"""Updating the stored innings and career tables after new or corrected matches land.

Innings of the landed matches are replaced, and careers are computed again only
for players of their old or new version.  The result equals a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease import config
from crease.operators import batting, bowling, silver
from crease.plans.gold import Gold
from crease.sources import documents, sinks

# Career columns that the report compares: its name for them, then the column for batters and for bowlers.
COMPARED = {
    "matches": ("matches", "matches"),
    "total": ("runs", "wickets"),
    "rate": ("strike_rate", "economy"),
    "impact": ("impact_score", "impact_score"),
    "trajectory": ("form_trajectory", "form_trajectory"),
}


def refresh_players(stored: Gold, warehouse: str, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Apply the landing documents to the innings and careers of ``stored``, into ``warehouse``.

    Returns a row for each player whose career changed, appeared or fell away."""
    files, registry = stored.inputs.match_files, stored.inputs.registry
    idx = sinks.store(documents.index(files), f"{warehouse}/landing_index")
    sinks.overwrite(documents.quarantine(idx), f"{warehouse}/quarantine")
    chosen = documents.chosen_versions(idx)
    landed = sinks.store(silver.enrich(documents.flatten(documents.load_chosen(files, chosen)), t), f"{warehouse}/landed_silver")
    matches = chosen.select("match_id")
    batters = _side("batter", stored.batter_innings, batting.innings_rows(landed), stored.batter_career, matches, registry, warehouse, t)
    bowlers = _side("bowler", stored.bowler_by_match, bowling.by_match(landed), stored.bowler_career, matches, registry, warehouse, t)
    return batters.unionByName(bowlers)


def _side(
    role: str, innings: DataFrame, fresh: DataFrame, careers: DataFrame, matches: DataFrame, registry: DataFrame, warehouse: str, t: config.Thresholds
) -> DataFrame:
    id_col = f"{role}_id"
    # Form follows the id over all its names; players without an id are told apart by name.
    key = F.coalesce(F.concat(F.lit("id "), F.col(id_col)), F.concat(F.lit("name "), F.col(role)), F.lit("")).alias("_key")
    updated = sinks.store(innings.join(matches, "match_id", "left_anti").unionByName(fresh), f"{warehouse}/{role}_innings")
    old_version = innings.join(matches, "match_id", "left_semi").select(key)
    touched = sinks.store(old_version.union(fresh.select(key)).distinct(), f"{warehouse}/{role}s_touched")

    def of(rows: DataFrame, how: str) -> DataFrame:
        return rows.withColumn("_key", key).join(touched, "_key", how).drop("_key")

    career = batting.career if role == "batter" else bowling.career
    recomputed = sinks.store(career(of(updated, "left_semi"), registry, t), f"{warehouse}/{role}_career_touched")
    sinks.overwrite(of(careers, "left_anti").unionByName(recomputed), f"{warehouse}/{role}_career")

    columns = {name: pair[role == "bowler"] for name, pair in COMPARED.items()}
    values = F.struct(*[F.col(c).alias(name) for name, c in columns.items()])

    def version(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col(role).alias("player"), F.col(id_col).alias("player_id"), values.alias(name))

    both = version(of(careers, "left_semi"), "before").unionByName(version(recomputed, "after"), allowMissingColumns=True)
    pairs = both.groupBy("player", "player_id").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    change = F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "dropped").otherwise("changed")
    differs = F.lit(False)
    for name in columns:
        differs = differs | ~F.col(f"before.{name}").eqNullSafe(F.col(f"after.{name}"))
    shown = [F.col(f"{when}.{name}").alias(f"{name}_{when}") for name in columns for when in ("before", "after")]
    return pairs.filter(differs).select(F.lit(role).alias("entity_type"), "player", "player_id", change.alias("change"), *shown)
