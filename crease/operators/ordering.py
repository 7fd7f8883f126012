"""Ranking whole tables without funnelling them through one task.

``Window.orderBy`` without a partition moves every row to a single task.  For
reports that rank all rows, :func:`global_rank` instead sorts with range
partitioning (many tasks), numbers rows inside each sorted partition and adds
the row counts of the partitions before it.  The only extra data is one row
per partition, so nothing grows with the table on a single task.

Rolling windows (:func:`rolling_over_rows`) number rows per (id, date)
instead of per id, so a player with a huge share of the rows is spread over
many tasks.

Top-k reports use ``orderBy(...).limit(k)`` first: Spark keeps k rows per
partition before the final merge, so ranking the k survivors in one window is
bounded by k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.sources.sinks import new_run_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1..n in ``order`` (ties broken arbitrarily but
    consistently within one run).

    The sorted rows are written once and read twice: sorting them again would
    draw other range boundaries, and rows would no longer match their offsets."""
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    path = new_run_dir(df.sparkSession, "ranked")
    numbered.write.mode("overwrite").parquet(path)
    ids = df.sparkSession.read.schema(numbered.schema).parquet(path).withColumns(
        {"_part": F.shiftright(F.col("_mid"), _ROW_BITS), "_row": F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)}
    )
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the offset window runs over a table bounded by the partition count.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    ranked = ids.join(F.broadcast(offsets), on="_part")
    rank = (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_row") + 1).cast("int")
    return ranked.withColumn(name, rank).drop("_mid", "_part", "_row", "_before")


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``name`` = 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rolling_over_rows(
    df: DataFrame, id_col: str, bucket_col: str, order_rest: list[Column], means: dict[str, str], rows: int
) -> DataFrame:
    """Rolling means over the current and the previous ``rows - 1`` rows of
    each ``id_col`` (rounded to 2 decimals, nulls ignored), plus
    ``match_rank`` (1 on the last row of the id).  Rows are ordered by
    ``bucket_col`` (nulls first), then ``order_rest``.

    Equivalent, bit for bit, to ``avg(...).over(partitionBy(id).orderBy(...)
    .rowsBetween(-(rows-1), 0))``, but no step gathers a whole id into one
    task, so it holds when one id has a large share of all rows:

    1. Rows are counted per (id, bucket) with a partial aggregate; a running
       sum over those counts (one row per bucket of an id, for example one
       per calendar date) gives each bucket's offset within its id.
    2. A row number within (id, bucket) plus the offset is the row's position
       in its id.
    3. Each row sends its values to itself and the next ``rows - 1``
       positions; each (id, position) gathers at most ``rows`` values, which
       are summed in row order from 0.0 exactly as a window frame sums them.
    """
    counts = df.groupBy(id_col, bucket_col).agg(F.count(F.lit(1)).alias("_c"))
    by_bucket = Window.partitionBy(id_col).orderBy(F.col(bucket_col).asc_nulls_first())
    offsets = counts.select(
        F.col(id_col).alias("_oid"),
        F.col(bucket_col).alias("_ob"),
        F.coalesce(F.sum("_c").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_c").over(by_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    )
    local = F.row_number().over(Window.partitionBy(id_col, bucket_col).orderBy(*order_rest))
    numbered = df.withColumn("_local", local)
    cond = numbered[id_col].eqNullSafe(offsets["_oid"]) & numbered[bucket_col].eqNullSafe(offsets["_ob"])
    placed = numbered.join(offsets, cond).withColumn("_pos", F.col("_off") + F.col("_local") - 1)
    sources = sorted(set(means.values()))
    sent = placed.select(
        F.col(id_col).alias("_id"),
        F.explode(F.sequence(F.col("_pos"), F.col("_pos") + (rows - 1))).alias("_target"),
        F.struct(F.col("_pos").alias("p"), *[F.col(c).alias(c) for c in sources]).alias("_v"),
    )
    gathered = sent.groupBy("_id", "_target").agg(F.array_sort(F.collect_list("_v")).alias("_frame"))
    windowed = gathered.select("_id", "_target", *[_frame_mean(src).alias(name) for name, src in means.items()])
    out = placed.join(windowed, placed[id_col].eqNullSafe(windowed["_id"]) & (placed["_pos"] == windowed["_target"]))
    rank = (F.col("_n") - F.col("_pos")).cast("int").alias("match_rank")
    return out.select(*df.columns, *means.keys(), rank)


def latest_rows(df: DataFrame, id_col: str, order: list[str], rows: int) -> DataFrame:
    """The last ``rows`` rows of each ``id_col`` in ``order`` (ascending, nulls first), with ``_n`` = 1 on the last.

    Spark keeps the last ``rows`` rows of an id in every task before it
    shuffles, so a frequent id stays small."""
    latest = Window.partitionBy(id_col).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_n", F.row_number().over(latest)).filter(F.col("_n") <= rows)


def latest_means(df: DataFrame, id_col: str, order: list[str], means: dict[str, str], rows: int) -> DataFrame:
    """Means over the last ``rows`` rows of each ``id_col``: what
    :func:`rolling_over_rows` gives at match_rank 1 for the same order
    (ascending, nulls first), without a frame for every row."""
    kept = latest_rows(df, id_col, order, rows)
    value = F.struct((-F.col("_n")).alias("p"), *[F.col(c).alias(c) for c in sorted(set(means.values()))])
    gathered = kept.groupBy(id_col).agg(F.array_sort(F.collect_list(value)).alias("_frame"))
    return gathered.select(id_col, *[_frame_mean(src).alias(name) for name, src in means.items()])


def _frame_mean(src: str) -> Column:
    """Mean of ``src`` over a gathered frame (sorted by position), nulls
    ignored, summed left to right like Spark's window average."""
    values = F.filter(F.transform(F.col("_frame"), lambda v: v[src]), lambda x: x.isNotNull())
    total = F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.when(F.size(values) > 0, F.round(total / F.size(values), 2))
