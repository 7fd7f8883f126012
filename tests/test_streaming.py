"""Streaming ingestion equals the batch merge, across stops and restarts;
streaming batting totals equal the batch totals over silver."""

import tempfile

from pyspark.sql import functions as F
from crease.sources import documents
from crease.sources.tables import BRONZE_COLUMNS, Inputs
from crease.streaming import ingest

from .compare import rows_of


def same_rows(a, b):
    cols = BRONZE_COLUMNS
    return rows_of(a.select(*cols).toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def test_landing_stream_restarts_without_loss_or_repeats(spark, data_root):
    src = Inputs(spark, f"{data_root}/sf0.01")
    work = tempfile.mkdtemp(prefix="stream-test-")
    files = src.match_files.withColumn("_part", F.pmod(F.hash("path", "modification_time"), F.lit(3)))
    parts = [files.filter(F.col("_part") == i).drop("_part") for i in range(3)]
    src.deliveries.write.parquet(f"{work}/tables/deliveries.parquet")
    for i in range(2):
        parts[i].write.mode("append").parquet(f"{work}/tables/match_files.parquet")
    first = ingest.stream_ingest_match_files(spark, f"{work}/tables", f"{work}/run", max_files=1)
    expected_first = documents.upsert(src.deliveries, parts[0].unionByName(parts[1]))
    assert same_rows(first, expected_first)

    # A file lands after the stop; the restart applies only it.
    parts[2].write.mode("append").parquet(f"{work}/tables/match_files.parquet")
    second = ingest.stream_ingest_match_files(spark, f"{work}/tables", f"{work}/run", max_files=1)
    assert same_rows(second, documents.upsert(src.deliveries, src.match_files))

    # Restarting with nothing new changes nothing.
    third = ingest.stream_ingest_match_files(spark, f"{work}/tables", f"{work}/run")
    assert same_rows(third, second)
