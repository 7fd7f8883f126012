"""Whether newly landed matches look like the stored ones.

Each measure of an innings is compared by the greatest distance between its two
distributions (Kolmogorov-Smirnov).  Measures take few different values, so counts for
each value are all that is compared.  Many comparisons give false alarms by chance;
those flagged are chosen so that about one in twenty is false (Benjamini-Hochberg)."""

from __future__ import annotations

from math import pi, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = {
    "runs": F.sum, "extras": F.sum, "wickets": F.count_if, "dots": F.count_if, "boundaries": F.count_if,
}
_SOURCES = {"runs": "runs_total", "extras": "runs_extras", "wickets": "is_wicket", "dots": "is_dot_ball", "boundaries": "is_boundary"}
FALSE_ALARMS = 0.05


def innings_measures(silver: DataFrame, *keys: str) -> DataFrame:
    """(keys, measure, value) for each innings."""
    innings = silver.groupBy(*keys, "match_id", "innings_number").agg(*[f(_SOURCES[m]).cast("long").alias(m) for m, f in MEASURES.items()])
    return innings.unpivot([*keys, "match_id", "innings_number"], list(MEASURES), "measure", "value").select(*keys, "measure", F.coalesce("value", F.lit(0)).alias("value"))


def chance_of(size: Column) -> Column:
    """Chance that two samples of one distribution are further apart; ``size`` is distance² n m / (n + m).

    Two forms of one series, each where it needs few terms."""
    far = sum(((-1) ** (k - 1) * F.exp(-2 * k * k * size) for k in range(2, 9)), F.exp(-2 * size)) * 2
    near = 1 - sqrt(2 * pi) / F.sqrt(size) * sum((F.exp(-((2 * k - 1) ** 2) * pi**2 / (8 * size)) for k in range(2, 5)), F.exp(-(pi**2) / (8 * size)))
    return F.when(size <= 0, 1.0).when(size < 0.5, near).otherwise(far)


def drift(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare ``landed`` silver rows, which carry their landing_month, with ``stored`` ones.

    One row for each month and measure; none without stored innings."""
    new = innings_measures(landed, "landing_month").groupBy("landing_month", "measure", "value").agg(F.count("*").alias("new"))
    old = innings_measures(stored).groupBy("measure", "value").agg(F.count("*").alias("old"))
    months = new.select("landing_month", "measure").distinct()
    both = new.withColumn("old", F.lit(0)).unionByName(months.join(old, "measure").withColumn("new", F.lit(0)))
    both = both.groupBy("landing_month", "measure", "value").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    group = Window.partitionBy("landing_month", "measure")
    below = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    apart = F.abs(F.sum("new").over(below) / F.sum("new").over(group) - F.try_divide(F.sum("old").over(below), F.sum("old").over(group)))
    mean = lambda c: F.try_divide(F.sum(F.col("value") * F.col(c)), F.sum(c))
    found = both.withColumn("apart", apart).groupBy("landing_month", "measure").agg(
        F.sum("new").alias("new_innings"), F.sum("old").alias("stored_innings"), mean("new").alias("new_mean"), mean("old").alias("stored_mean"), F.max("apart").alias("distance")
    ).filter("stored_innings > 0")
    n, m = F.col("new_innings"), F.col("stored_innings")
    found = found.withColumn("p_value", chance_of(F.pow("distance", F.lit(2.0)) * n * m / (n + m)))
    # One row for each month and measure is few enough for one window.
    every = Window.partitionBy(F.lit(0))
    passes = F.col("p_value") <= FALSE_ALARMS * F.row_number().over(every.orderBy("p_value")) / F.count("*").over(every)
    limit = F.max(F.when(F.col("passes"), F.col("p_value"))).over(every)
    flagged = found.withColumn("passes", passes).withColumn("drifted", F.coalesce(F.col("p_value") <= limit, F.lit(False)))
    return flagged.select("landing_month", "measure", "new_innings", "stored_innings", "new_mean", "stored_mean", "distance", "p_value", "drifted")
