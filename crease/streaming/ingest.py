"""Incremental ingestion of landing files and live batting totals with
Structured Streaming.

Landing files: each micro-batch classifies its files, picks the latest
counting version of every match in the batch and writes three small outputs
keyed by the batch id (the chosen versions, their delivery rows and the
quarantined files).  Writing under the batch id makes a replayed batch
overwrite its own output, so a restart from the checkpoint neither loses nor
repeats a file.  The delivery table is then the stored deliveries with every
delivered match replaced by its latest version across all batches.

Batting totals: delivery rows stream in, are filtered to legal male T20 balls
outside super overs, de-duplicated in state (identical rows count once) and
aggregated per batter id.  The complete result is rewritten each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions import metrics as m
from crease.operators import silver
from crease.sources import documents, sinks
from crease.sources.tables import BRONZE_COLUMNS, BRONZE_SCHEMA, table_path

MATCH_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``: either a
    folder of part files named ``name.parquet`` (new parts become new
    batches) or a single file of that name."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(folder, name)
    # Spark's own listing tells a folder of part files from a single file on any store.
    listed = spark.read.schema(schema).parquet(path).inputFiles()
    if not any(file.endswith(f"/{name}.parquet") for file in listed):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def landing_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A landing folder of JSON documents as a stream of file rows
    (path, modification_time, length, content)."""
    raw = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true").load(landing_dir)
    return raw.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


class LandingIngest:
    """Per-batch writer for the landing stream; outputs live under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def versions_path(self) -> str:
        return f"{self.root}/versions"

    @property
    def rows_path(self) -> str:
        return f"{self.root}/rows"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        idx = documents.index(batch)
        chosen = documents.chosen_versions(idx)
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        chosen.select("*", tag).write.mode("overwrite").parquet(f"{self.versions_path}/batch_id={batch_id}")
        docs = documents.load_chosen(batch, chosen)
        rows = documents.flatten(docs.select("match_id", "doc")).withColumn("_mid", F.col("match_id"))
        versions = docs.select(F.col("match_id").alias("_mid"), "path", "modification_time")
        rows = rows.join(versions, on="_mid").drop("_mid")
        rows.write.mode("overwrite").parquet(f"{self.rows_path}/batch_id={batch_id}")
        documents.quarantine(idx).write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={batch_id}")

    def merged(self, spark: SparkSession, deliveries: DataFrame) -> DataFrame:
        """Stored deliveries with every delivered match replaced by its latest
        version over all committed batches."""
        versions = spark.read.parquet(self.versions_path)
        latest = versions.groupBy("match_id").agg(F.max(F.struct("modification_time", "path")).alias("_v")).select(
            "match_id", F.col("_v.modification_time").alias("modification_time"), F.col("_v.path").alias("path")
        )
        rows = spark.read.parquet(self.rows_path).join(latest, on=["match_id", "modification_time", "path"], how="left_semi")
        kept = deliveries.select(*BRONZE_COLUMNS).join(latest.select("match_id"), on="match_id", how="left_anti")
        return kept.unionByName(rows.select(*BRONZE_COLUMNS))


def run_landing_ingest(stream: DataFrame, root: str, checkpoint: str) -> LandingIngest:
    """Run the landing stream until the files available now are applied."""
    sink = LandingIngest(root)
    query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return sink


def stream_ingest_match_files(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Ingest the ``match_files`` table of ``base_dir`` as a file stream on
    top of its ``deliveries`` table; returns the resulting delivery table."""
    work = work_dir or sinks.new_run_dir(spark, "landing-ingest")
    stream = table_stream(spark, base_dir, "match_files", MATCH_FILES_SCHEMA, max_files)
    sink = run_landing_ingest(stream, f"{work}/out", f"{work}/checkpoint")
    deliveries = spark.read.parquet(table_path(base_dir, "deliveries"))
    return sink.merged(spark, deliveries)


# ---------------------------------------------------------------- running totals

TOTALS_COLUMNS = ["batter_id", "runs", "balls", "dismissals", "fours", "sixes", "strike_rate"]


def batting_totals_stream(deliveries: DataFrame) -> DataFrame:
    """Streaming aggregate of career batting totals per batter id.

    Identical delivery rows are dropped in state before they are counted, so
    a match loaded twice counts once."""
    balls = silver.population(deliveries.select(*BRONZE_COLUMNS)).filter(
        F.col("extras_wides").isNull() & F.col("extras_noballs").isNull() & F.col("batter_id").isNotNull()
    )
    unique = balls.dropDuplicates()
    own_out = F.col("is_wicket") & (F.col("player_out") == F.col("batter"))
    return unique.groupBy("batter_id").agg(
        F.sum("runs_batter").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
        F.count(F.when(own_out, 1)).alias("dismissals"),
        F.count(F.when(F.col("runs_batter") == 4, 1)).alias("fours"),
        F.count(F.when(F.col("runs_batter") == 6, 1)).alias("sixes"),
    )


def run_batting_totals(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Keep the totals table at ``out_path`` current; each batch rewrites
    the complete (per-batter, hence small) result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    agg = batting_totals_stream(stream)
    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_totals(spark: SparkSession, out_path: str) -> DataFrame:
    totals = spark.read.parquet(out_path)
    return totals.withColumn("strike_rate", m.strike_rate("runs", "balls")).select(*TOTALS_COLUMNS)


def stream_batter_running_totals(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the ``deliveries`` table of ``base_dir`` into live batting
    totals; returns the totals after every available row is applied."""
    work = work_dir or sinks.new_run_dir(spark, "batting-totals")
    stream = table_stream(spark, base_dir, "deliveries", BRONZE_SCHEMA, max_files)
    run_batting_totals(stream, f"{work}/totals", f"{work}/checkpoint")
    return read_totals(spark, f"{work}/totals")
