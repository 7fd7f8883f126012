"""Career totals on many days at once.

A career adds up innings, so its totals on a day are running sums over the innings that
came and went until then.  The work follows the number of innings, however many days are
asked for, and the running sums go over one row for each player and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_on_days(innings: DataFrame, steps, days: DataFrame | None = None) -> DataFrame:
    """Career totals of each player on every ``day`` that changes them, and on those of ``days`` (player columns, day).

    An innings counts from the day in ``since`` (null: from the start) to the day before
    ``until`` (null: for good).  ``steps`` is the batting or the bowling module; the
    columns are those that its ``career_rates`` reads."""
    player, rate = steps.PLAYER, F.round(F.col(steps.RATE) * 100).cast("bigint")

    def once(*key: str) -> Column:
        """1 on the first row of each ``key`` that counts at the same time, else 0."""
        same = Window.partitionBy(*player, *key, "until").orderBy(F.asc_nulls_first("since"))
        return F.when(F.row_number().over(same) == 1, 1).otherwise(0)

    values = {"matches": once("match_id"), steps.INNINGS: once("match_id", "innings_number")}
    values |= {name: F.col(source) for name, source in steps.SUMS.items()}
    values |= {"_n": rate.isNotNull().cast("int"), "_sum": rate, "_squares": rate * rate}
    rows = innings.select(*player, "since", "until", *[value.alias(f"_{name}") for name, value in values.items()])
    comes, goes = (F.struct(F.col(day).alias("day"), F.lit(sign).alias("sign")) for day, sign in (("since", 1), ("until", -1)))
    rows = rows.withColumn("_at", F.explode(F.when(F.col("until").isNull(), F.array(comes)).otherwise(F.array(comes, goes))))
    changes = rows.select(*player, "_at.day", *[(F.col("_at.sign") * F.col(f"_{name}")).alias(name) for name in values])
    if days is not None:
        changes = changes.unionByName(days, allowMissingColumns=True)
    by_day = changes.groupBy(*player, "day").agg(*[F.sum(name).alias(name) for name in values])
    until_day = Window.partitionBy(*player).orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = by_day.select(*player, "day", *[F.sum(name).over(until_day).alias(name) for name in values])

    # Rates have two decimals, so sums of hundredths are exact and nothing is lost when innings leave again.
    n, total, squares = (F.col(c).cast("decimal(19,0)") for c in ("_n", "_sum", "_squares"))
    spread = F.sqrt((n * squares - total * total).cast("double") / (F.col("_n") * (F.col("_n") - 1))) / 100
    return totals.withColumns(
        {
            steps.MEAN_RATE: F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n") / 100),
            steps.RATE_SPREAD: F.when(F.col("_n") > 1, spread),
        }
    ).drop("_n", "_sum", "_squares")
