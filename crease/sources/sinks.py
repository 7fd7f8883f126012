"""Writing tables: overwrite, partitioned and clustered writes, append-only
logs, CSV export, and the shared folder jobs write into.

Jobs never overwrite a path they are reading from; a table that is enriched
(for example careers with registry keys) is enriched before its single write.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zlib
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"
EMPTY = "__EMPTY__"  # an empty text in the name of a partition folder, where Spark would store it as null


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is missing on a local master (tests, a laptop), a fresh
    folder is created and registered; on a cluster a missing setting is an
    error, because executors cannot share a machine-local folder."""
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if conf:
        return conf.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="crease-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder unique to one run under the shared folder."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def warehouse_dir(spark: SparkSession, base_dir: str, kind: str = "tables") -> str:
    """The folder of the stored tables built from the inputs in ``base_dir``, the same on every run."""
    base = base_dir.rstrip("/")
    return f"{shared_dir(spark)}/warehouse/{os.path.basename(base)}-{zlib.crc32(base.encode()):08x}/{kind}"


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None, cluster_by: list[str] | None = None, tasks: int | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet.

    ``cluster_by`` range-partitions and sorts rows on those columns (after the
    partition columns) so each file covers a narrow key range and Parquet
    min/max statistics skip files for player or date lookups.  Range
    partitioning samples the data, so a hot key is split across files.  ``tasks`` is
    the number of ranges that are sorted apart; without it Spark's settings decide.  Partition
    columns are text; :func:`read_stored` gives empty ones back as they were."""
    out = df.withColumns({c: F.when(F.col(c) == "", EMPTY).otherwise(F.col(c)) for c in partition_by or []})
    if cluster_by:
        keys = (partition_by or []) + cluster_by
        out = out.repartitionByRange(*([tasks] if tasks else []), *keys).sortWithinPartitions(*keys)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None) -> DataFrame:
    """Read a table written by :func:`overwrite`, with its columns in the order of ``schema``.

    Filters on partition columns still skip whole folders."""
    names = {c: F.when(F.col(c) != EMPTY, F.col(c)).when(F.col(c) == EMPTY, "").alias(c) for c in partition_by or []}
    return spark.read.schema(schema).parquet(path).select(*[names.get(c, F.col(c)) for c in schema.names])


def store(df: DataFrame, path: str, partition_by: list[str] | None = None, cluster_by: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return it as stored."""
    overwrite(df, path, partition_by, cluster_by, tasks)
    return read_stored(df.sparkSession, path, df.schema, partition_by)


def append(df: DataFrame, path: str) -> None:
    """Append rows to an append-only log table."""
    df.write.mode("append").parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an append-only log whose schema may have grown over time."""
    return spark.read.option("mergeSchema", "true").parquet(path)


# CSV options that make a write and a read with the table's schema a round
# trip: values keep their white space, quoted values may span lines (model
# texts do), nulls are written as \N so that an empty text stays distinct
# from a null.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header line."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`export_csv` with the table's schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).options(multiLine="true", emptyValue="").csv(path)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_new(df: DataFrame, path: str, key: list[str]) -> None:
    """Append only rows whose ``key`` is not yet in the table at ``path``; nulls equal nulls."""
    existing = read_if_stored(df.sparkSession, path)
    if existing is not None:
        old = existing.select(*[F.col(c).alias(f"_{c}") for c in key]).distinct()
        df = df.join(old, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]), "left_anti")
    append(df, path)
