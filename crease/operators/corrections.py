"""What a re-delivered match changes, ball by ball, before it replaces the stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources import documents
from crease.sources.tables import BRONZE_COLUMNS

BALL = ["match_id", "innings_number", "over_number", "ball_index"]


def correction_diff(deliveries: DataFrame, match_files: DataFrame) -> DataFrame:
    """One row for each ball of a stored match that its latest landing document adds, removes or changes.

    Repeated rows collapse before they are compared.  A ball stored with several
    different rows has a set of values in each column, and the sets are compared."""
    chosen = documents.chosen_versions(documents.index(match_files))
    stored = deliveries.select(*BRONZE_COLUMNS).join(chosen.select("match_id"), "match_id", "left_semi")
    landed = chosen.join(stored.select("match_id").distinct(), "match_id", "left_semi")
    new = documents.flatten(documents.load_chosen(match_files, landed))
    both = stored.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True))).distinct()

    def values(column: str, is_new: bool) -> F.Column:
        # A mark before each value keeps a null apart from an empty text.
        marked = F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))
        return F.sort_array(F.collect_set(F.when(F.col("_new") == is_new, marked)))

    columns = sorted(set(BRONZE_COLUMNS) - set(BALL))
    differing = F.array_compact(F.array(*[F.when(values(c, False) != values(c, True), F.lit(c)) for c in columns]))
    balls = both.groupBy(*BALL).agg(F.min("_new").alias("_added"), (~F.max("_new")).alias("_removed"), differing.alias("_differing"))
    change = F.when(F.col("_added"), "added").when(F.col("_removed"), "removed").otherwise("changed")
    listed = F.when(F.col("_added") | F.col("_removed"), F.array().cast("array<string>")).otherwise(F.col("_differing"))
    return balls.filter(F.size("_differing") > 0).select(*BALL, change.alias("change"), listed.alias("changed_columns"))
