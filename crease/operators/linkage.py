"""Ids for players who come without one, from their name, team and dates.

Names are compared in blocks of players that share an initial and either the first or
the last letters of the surname, once for each distinct name.  A candidate's score adds
how alike the names are, whether the candidate has played for the team, and how far the
match lies from the candidate's known matches.  Within a match an id is given once, to
the best pair first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Weights:
    """What counts for a candidate; the names alone give at most 1."""

    team: float = 0.3  # has played for the team in another match
    year_apart: float = 0.05  # lost for each year between the match and the known ones
    years: float = 5.0  # beyond which more years change nothing
    least: float = 0.85  # below this score no id is given
    margin: float = 0.02  # by which the best candidate must lead the next
    rounds: int = 3  # times that players whose id went to another may try their next candidate


DEFAULT = Weights()
_BLOCK = 3  # letters of the surname that a block shares


def _name_parts(name: Column) -> dict[str, Column]:
    plain = F.lower(F.trim(name))
    given, surname = F.substring_index(plain, " ", 1), F.expr("''")
    surname = F.when(F.contains(plain, F.lit(" ")), F.substring(plain, F.length(given) + 2, 1 << 30)).otherwise(plain)
    return {"given": given, "surname": surname}


def _blocks() -> Column:
    letters = F.regexp_replace("surname", r"[^\p{L}]", "")
    initial = F.left("given", F.lit(1))
    return F.array_distinct(F.array(F.concat(initial, F.lit("<"), F.left(letters, F.lit(_BLOCK))), F.concat(initial, F.lit(">"), F.right(letters, F.lit(_BLOCK)))))


def known_players(balls: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Names (player_id, name) and appearances (player_id, team, first_date, last_date) of batters with an id."""
    own = balls.filter("batter_id is not null and batter is not null")
    names = own.select(F.col("batter_id").alias("player_id"), F.col("batter").alias("name")).union(registry.select("player_id", "name")).distinct()
    seen = own.groupBy(F.col("batter_id").alias("player_id"), F.col("team_batting").alias("team"))
    return names, seen.agg(F.min("match_date").cast("date").alias("first_date"), F.max("match_date").cast("date").alias("last_date"))


def candidates(unknown: DataFrame, names: DataFrame) -> DataFrame:
    """(player, player_id, likeness): ids whose name could be that of ``player``; likeness is 1 for equal names.

    One of the two given names must begin with the other, so initials may be cut short."""
    def parts(df: DataFrame, col: str) -> DataFrame:
        return df.withColumns(_name_parts(F.col(col))).withColumn("block", F.explode(_blocks()))

    left = parts(unknown.select("player").distinct(), "player").withColumnsRenamed({"given": "given_a", "surname": "surname_a"})
    right = parts(names, "name").withColumnsRenamed({"given": "given_b", "surname": "surname_b"})
    apart = F.levenshtein("surname_a", "surname_b")
    likeness = 1 - apart / F.greatest(F.length("surname_a"), F.length("surname_b"), F.lit(1))
    met = left.join(right, "block").filter(F.startswith("given_a", "given_b") | F.startswith("given_b", "given_a"))
    return met.groupBy("player", "player_id").agg(F.max(likeness).alias("likeness"))


def link_players(unknown: DataFrame, balls: DataFrame, registry: DataFrame, w: Weights = DEFAULT) -> DataFrame:
    """``unknown`` with linked_id and the registry's unique_name, both null where no id fits.

    ``unknown`` has match_id, match_date, team and player, one row for each player of a
    match, and may have further columns; ``balls`` are deliveries that have ids.  An id
    that bats in a match already is not given again there."""
    names, seen = known_players(balls, registry)
    row = F.struct(*[F.col(c) for c in unknown.columns]).alias("row")
    rows = unknown.select(row, "match_id", "team", "player", F.col("match_date").cast("date").alias("day"))
    spans = seen.groupBy("player_id").agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    teams = seen.select("player_id", "team", F.lit(w.team).alias("for_team"))
    taken = balls.filter("batter_id is not null").select("match_id", F.col("batter_id").alias("player_id")).distinct()

    found = rows.join(candidates(unknown, names), "player").join(teams, ["player_id", "team"], "left").join(spans, "player_id", "left")
    days = F.greatest(F.datediff("first_date", "day"), F.datediff("day", "last_date"), F.lit(0))
    late = F.least(F.coalesce(days / 365.25, F.lit(w.years)), F.lit(w.years)) * w.year_apart
    scored = found.withColumn("score", F.round(F.col("likeness") + F.coalesce("for_team", F.lit(0.0)) - late, 6))
    scored = scored.join(taken, ["match_id", "player_id"], "left_anti").filter(F.col("score") >= w.least)
    of_row = Window.partitionBy("match_id", "row").orderBy(F.desc("score"), "player_id")
    lead = F.col("score") - F.coalesce(F.lead("score").over(of_row), F.lit(-1.0))
    ranked = scored.select("match_id", "row", "player_id", "score", lead.alias("lead"), F.row_number().over(of_row).alias("rank"))
    # Candidates after a close call are as doubtful as the first two.
    sure = ranked.withColumn("least_lead", F.min("lead").over(of_row)).filter((F.col("least_lead") >= w.margin) & (F.col("rank") <= w.rounds))

    options = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("cost"), "row", "player_id")))
    pairs = sure.groupBy("match_id").agg(options.alias("options"))
    # Best pair first: a pair counts if neither its row nor its id is in an earlier pair that counts.
    free = lambda kept, o: ~F.exists(kept, lambda k: (k["row"] == o["row"]) | (k["player_id"] == o["player_id"]))
    start = F.expr("slice(options, 1, 0)")
    chosen = F.aggregate("options", start, lambda kept, o: F.when(free(kept, o), F.concat(kept, F.array(o))).otherwise(kept))
    links = pairs.select(F.inline(chosen)).select("row", F.col("player_id").alias("linked_id"))
    known = registry.select(F.col("player_id").alias("linked_id"), "unique_name")
    return rows.select("row").join(links, "row", "left").join(known, "linked_id", "left").select("row.*", "linked_id", "unique_name")


def link_quality(links: DataFrame, findable: DataFrame) -> DataFrame:
    """One row: how many of the ids hidden in ``true_id`` were found again.

    ``findable`` lists the ids (player_id) that the search could know; recall counts
    rows with such an id, precision all rows that have both ids."""
    marked = links.join(findable.select(F.col("player_id").alias("true_id")).distinct().withColumn("is_findable", F.lit(True)), "true_id", "left")
    right = F.coalesce(F.col("linked_id") == F.col("true_id"), F.lit(False))
    counts = marked.filter("true_id is not null").agg(
        F.count("*").alias("hidden"), F.count_if("is_findable").alias("findable"), F.count("linked_id").alias("linked"),
        F.count_if(right).alias("right_links"), F.count_if(right & F.col("is_findable")).alias("_found"),
    )
    return counts.withColumns({"precision": F.try_divide("right_links", "linked"), "recall": F.try_divide("_found", "findable")}).drop("_found")
