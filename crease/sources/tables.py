"""Reading the input tables and the column layout of the delivery fact.

Inputs are Parquet tables under one base folder, one ``<name>.parquet`` path
per table.  Reads are lazy, so Catalyst prunes columns and pushes filters into
the Parquet scan of whatever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 36 columns of the delivery fact, in stored order.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.StringType()),
        T.StructField("match_date", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("match_type", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("team_home", T.StringType()),
        T.StructField("team_away", T.StringType()),
        T.StructField("toss_winner", T.StringType()),
        T.StructField("toss_decision", T.StringType()),
        T.StructField("match_winner", T.StringType()),
        T.StructField("outcome_result", T.StringType()),
        T.StructField("is_dl_match", T.BooleanType()),
        T.StructField("data_missing_flag", T.BooleanType()),
        T.StructField("innings_number", T.IntegerType()),
        T.StructField("team_batting", T.StringType()),
        T.StructField("is_super_over", T.BooleanType()),
        T.StructField("over_number", T.IntegerType()),
        T.StructField("ball_index", T.IntegerType()),
        T.StructField("batter", T.StringType()),
        T.StructField("batter_id", T.StringType()),
        T.StructField("bowler", T.StringType()),
        T.StructField("bowler_id", T.StringType()),
        T.StructField("non_striker", T.StringType()),
        T.StructField("runs_batter", T.IntegerType()),
        T.StructField("runs_extras", T.IntegerType()),
        T.StructField("runs_total", T.IntegerType()),
        T.StructField("extras_wides", T.IntegerType()),
        T.StructField("extras_noballs", T.IntegerType()),
        T.StructField("extras_byes", T.IntegerType()),
        T.StructField("extras_legbyes", T.IntegerType()),
        T.StructField("is_wicket", T.BooleanType()),
        T.StructField("wicket_kind", T.StringType()),
        T.StructField("player_out", T.StringType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("unique_name", T.StringType()),
        T.StructField("key_cricinfo", T.StringType()),
        T.StructField("key_cricketarchive", T.StringType()),
        T.StructField("cricinfo_url", T.StringType()),
    ]
)

QUALITY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_ts", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read the Parquet table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """The player registry from a CSV file with a header line; empty fields are null."""
    return spark.read.schema(REGISTRY_SCHEMA).options(header="true", multiLine="true", escape='"').csv(path)


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Listing of the JSON documents at any depth below ``path``: path, modification_time, length, content."""
    files = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="*.json").load(path)
    return files.withColumnRenamed("modificationTime", "modification_time")


class Inputs:
    """The input tables of one base folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def deliveries(self) -> DataFrame:
        return self._read("deliveries").select(*BRONZE_COLUMNS)

    @property
    def match_files(self) -> DataFrame:
        return self._read("match_files")

    @property
    def registry(self) -> DataFrame:
        return self._read("registry")

    @property
    def model_replies(self) -> DataFrame:
        return self._read("model_replies")

    @property
    def agent_actions(self) -> DataFrame:
        return self._read("agent_actions")
