"""Helpers shared by the text operators: staging tables, held-out rows and bounded samples."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.sources.sinks import shared_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    The stored copy outlives lost executors and cuts the lineage, so later
    steps never repeat the work above it."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_rows(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """Rows of ``docs`` that meet ``condition`` on the columns that ``judge`` adds.

    The columns of ``docs`` keep their values, also where ``judge`` uses the same names."""
    return judge(docs.select(F.struct(*docs.columns).alias("row"), "text")).where(condition).select("row.*")


def fold(id_col: str | Column, folds: int) -> Column:
    """Fold number of a row: CRC-32 of the id written as text, modulo ``folds``."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(col.cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, chosen by the hash of ``id_col``.

    Every row is equally likely, the choice does not depend on partitioning,
    and Spark keeps only ``rows`` rows per task before the final merge."""
    return df.orderBy(F.xxhash64(id_col), F.col(id_col)).limit(rows)
