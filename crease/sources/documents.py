"""Landing folder of match documents → the 36-column delivery fact.

A landing listing has one row per file (path, modification_time, length,
binary content), as Spark's ``binaryFile`` source produces it.  Ingestion runs
in two passes so that the expensive full parse happens once per kept file:

1. *Index*: every ``*.json`` file is parsed against a tiny schema (only
   ``info.dates``).  That classifies each
   version as counting, ``malformed_json`` or ``empty_dates`` and yields a
   small table of (match_id, path, modification_time, status).
2. *Load*: the latest counting version of each match (modification time,
   then greater path) is chosen from the index, joined back to its content,
   parsed with the full declared document schema and flattened with three
   ``posexplode`` calls (innings → overs → deliveries).  Positions, not the
   document's own over numbers, become innings_number, over_number and
   ball_index.

No Python runs on executors: parsing is Spark's JSON reader and the
flattening is generator expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.sources.tables import BRONZE_COLUMNS

S = T.StringType()

WICKET = T.StructType([T.StructField("player_out", S), T.StructField("kind", S)])
DELIVERY = T.StructType(
    [
        T.StructField("batter", S),
        T.StructField("bowler", S),
        T.StructField("non_striker", S),
        # Numbers are read as their text, so 1.0 is not lost; see whole_number().
        T.StructField("runs", T.StructType([T.StructField("batter", S), T.StructField("extras", S), T.StructField("total", S)])),
        T.StructField(
            "extras",
            T.StructType(
                [T.StructField("wides", S), T.StructField("noballs", S), T.StructField("byes", S), T.StructField("legbyes", S)]
            ),
        ),
        T.StructField("wickets", T.ArrayType(WICKET)),
    ]
)
INNINGS = T.StructType(
    [
        T.StructField("team", S),
        T.StructField("super_over", T.BooleanType()),
        T.StructField("overs", T.ArrayType(T.StructType([T.StructField("deliveries", T.ArrayType(DELIVERY))]))),
    ]
)
INFO = T.StructType(
    [
        T.StructField("dates", T.ArrayType(S)),
        T.StructField("season", S),  # ints in some documents; read as their digits
        T.StructField("gender", S),
        T.StructField("match_type", S),
        T.StructField("venue", S),
        T.StructField("city", S),
        T.StructField("event", T.StructType([T.StructField("name", S)])),
        T.StructField("teams", T.ArrayType(S)),
        T.StructField("toss", T.StructType([T.StructField("winner", S), T.StructField("decision", S)])),
        T.StructField(
            "outcome", T.StructType([T.StructField("winner", S), T.StructField("result", S), T.StructField("method", S)])
        ),
        T.StructField("missing", S),  # only its presence matters; any JSON value arrives as text
        T.StructField("registry", T.StructType([T.StructField("people", T.MapType(S, S))])),
    ]
)
CORRUPT = "_corrupt_record"
DOCUMENT_SCHEMA = T.StructType([T.StructField("info", INFO), T.StructField("innings", T.ArrayType(INNINGS)), T.StructField(CORRUPT, S)])
# A document is one JSON object and nothing else.  Inside brackets it must be the only element, and every value of
# ``info`` is accepted as text.
OBJECT_SCHEMA = "array<struct<info: string>>"
DATES_SCHEMA = "struct<dates: array<string>>"
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

JSON_SUFFIX = ".json"
LOADED, SUPERSEDED, QUARANTINED, IGNORED = "loaded", "superseded", "quarantined", "ignored"
MALFORMED, EMPTY_DATES = "malformed_json", "empty_dates"


def match_id_of(path: F.Column) -> F.Column:
    """File name without the ``.json`` suffix."""
    return F.regexp_extract(path, r"([^/]+)\.json$", 1)


def index(match_files: DataFrame) -> DataFrame:
    """Classify every listed version without materialising the documents.

    Columns: path, modification_time, match_id (null unless ``*.json``),
    length (bytes of content), reason (null when the document counts,
    else malformed_json / empty_dates; null for ignored files too),
    is_json.
    """
    is_json = F.col("path").endswith(JSON_SUFFIX)
    text = F.col("content").cast("string")
    doc = F.from_json(F.concat(F.lit("["), text, F.lit("]")), OBJECT_SCHEMA)
    # Every listed row is parsed where it lies; only the small index rows are
    # de-duplicated, so file contents are never shuffled for classification.
    parsed = match_files.select(
        "path",
        "modification_time",
        F.octet_length("content").cast("bigint").alias("length"),
        is_json.alias("is_json"),
        F.when(is_json, doc).alias("_doc"),
    )
    one_object = F.coalesce((F.size("_doc") == 1) & F.get("_doc", 0).isNotNull(), F.lit(False))
    malformed = ~one_object
    dates = F.from_json(F.get("_doc", 0)["info"], DATES_SCHEMA)["dates"]
    empty_dates = F.coalesce((F.size(dates) == 0) & dates.isNotNull(), F.lit(False))
    reason = F.when(F.col("is_json") & malformed, F.lit(MALFORMED)).when(F.col("is_json") & empty_dates, F.lit(EMPTY_DATES))
    rows = parsed.select(
        "path",
        "modification_time",
        F.when(F.col("is_json"), match_id_of(F.col("path"))).alias("match_id"),
        "length",
        reason.alias("reason"),
        "is_json",
    )
    return rows.dropDuplicates(["path", "modification_time"])


def chosen_versions(idx: DataFrame) -> DataFrame:
    """The version read for each match id: the latest counting file by
    modification time, then greater path.  A max over a struct is a partial
    aggregate, so a match delivered many times is reduced map-side."""
    counting = idx.filter(F.col("is_json") & F.col("reason").isNull())
    latest = counting.groupBy("match_id").agg(F.max(F.struct("modification_time", "path")).alias("_v"))
    return latest.select("match_id", F.col("_v.path").alias("path"), F.col("_v.modification_time").alias("modification_time"))


def quarantine(idx: DataFrame) -> DataFrame:
    """``*.json`` versions that are not a readable match document."""
    return idx.filter(F.col("reason").isNotNull()).select("path", "modification_time", "match_id", "length", "reason")


def whole_number(value: F.Column) -> F.Column:
    """Whole number written in any JSON form (``1``, ``1.0``, ``"1"``); null if it is none."""
    number = value.try_cast("double")
    return F.when(number == F.floor(number), number.try_cast("int"))


def _runs(value: F.Column) -> F.Column:
    """Runs of a ball: 0 if the document leaves them out, null if it gives something other than a whole number.

    The bronze quality checks report such nulls."""
    return F.when(value.isNull(), F.lit(0)).otherwise(whole_number(value))


def flatten(docs: DataFrame) -> DataFrame:
    """Parsed documents (match_id, doc) → one row per delivery (36 columns)."""
    info = F.col("doc.info")
    teams = info["teams"]
    people = info["registry"]["people"]
    match_cols = {
        "match_id": F.col("match_id"),
        "match_date": F.get(info["dates"], 0),
        "season": F.coalesce(info["season"], F.lit("")),
        "gender": F.coalesce(info["gender"], F.lit("")),
        "match_type": F.coalesce(info["match_type"], F.lit("")),
        "venue": F.coalesce(info["venue"], F.lit("Unknown")),
        "city": F.coalesce(info["city"], F.lit("Unknown")),
        "event_name": F.coalesce(info["event"]["name"], F.lit("")),
        "team_home": F.get(teams, 0),
        "team_away": F.get(teams, 1),
        "toss_winner": info["toss"]["winner"],
        "toss_decision": info["toss"]["decision"],
        "match_winner": info["outcome"]["winner"],
        "outcome_result": info["outcome"]["result"],
        "is_dl_match": F.coalesce(info["outcome"]["method"] == "D/L", F.lit(False)),
        "data_missing_flag": info["missing"].isNotNull(),
    }
    innings = docs.select(
        *[c.alias(n) for n, c in match_cols.items()],
        people.alias("_people"),
        F.posexplode("doc.innings").alias("innings_number", "_inn"),
    )
    overs = innings.select("*", F.posexplode("_inn.overs").alias("over_number", "_over"))
    balls = overs.select("*", F.posexplode("_over.deliveries").alias("ball_index", "_d"))
    d = F.col("_d")
    first_wicket = F.get(d["wickets"], 0)
    ball_cols = {
        "team_batting": F.col("_inn.team"),
        "is_super_over": F.coalesce(F.col("_inn.super_over"), F.lit(False)),
        "batter": d["batter"],
        "batter_id": F.col("_people")[d["batter"]],
        "bowler": d["bowler"],
        "bowler_id": F.col("_people")[d["bowler"]],
        "non_striker": d["non_striker"],
        "runs_batter": _runs(d["runs"]["batter"]),
        "runs_extras": _runs(d["runs"]["extras"]),
        "runs_total": _runs(d["runs"]["total"]),
        "extras_wides": whole_number(d["extras"]["wides"]),
        "extras_noballs": whole_number(d["extras"]["noballs"]),
        "extras_byes": whole_number(d["extras"]["byes"]),
        "extras_legbyes": whole_number(d["extras"]["legbyes"]),
        "is_wicket": F.coalesce(F.size(d["wickets"]) > 0, F.lit(False)),
        "wicket_kind": first_wicket["kind"],
        "player_out": first_wicket["player_out"],
    }
    return balls.withColumns(ball_cols).select(*BRONZE_COLUMNS)


def load_chosen(match_files: DataFrame, chosen: DataFrame) -> DataFrame:
    """The chosen versions parsed with the full document schema:
    (match_id, path, modification_time, doc)."""
    # Chosen versions are few next to the listing; AQE broadcasts them, and
    # only their contents are de-duplicated (copies are identical rows).
    picked = match_files.join(chosen, on=["path", "modification_time"], how="inner").dropDuplicates(["path", "modification_time"])
    docs = picked.select(
        "match_id",
        "path",
        "modification_time",
        F.from_json(F.col("content").cast("string"), DOCUMENT_SCHEMA, PARSE_OPTIONS).alias("doc"),
    )
    return docs


def ingest(match_files: DataFrame, idx: DataFrame | None = None) -> DataFrame:
    """The delivery fact of the latest counting version of every match.

    ``idx`` is the stored result of :func:`index`, if there is one."""
    chosen = chosen_versions(index(match_files) if idx is None else idx)
    return flatten(load_chosen(match_files, chosen))


def upsert(deliveries: DataFrame, match_files: DataFrame, idx: DataFrame | None = None) -> DataFrame:
    """Existing deliveries with every re-delivered match replaced by its
    latest counting version, plus new matches.

    A match with a counting version keeps none of its old rows, even when
    the new version has fewer or no deliveries.  The anti join is keyed on
    match_id only; the set of delivered ids is small next to the fact table,
    so AQE broadcasts it when its measured size allows."""
    chosen = chosen_versions(index(match_files) if idx is None else idx)
    kept = deliveries.select(*BRONZE_COLUMNS).join(chosen.select("match_id"), on="match_id", how="left_anti")
    return kept.unionByName(flatten(load_chosen(match_files, chosen)))


def file_audit(match_files: DataFrame) -> DataFrame:
    """Every listed version with its fate and the delivery rows it produced."""
    idx = index(match_files)
    chosen = chosen_versions(idx)
    rows = (
        flatten(load_chosen(match_files, chosen))
        .groupBy("match_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    loaded = chosen.join(rows, on="match_id", how="left").select(
        "path", "modification_time", F.lit(True).alias("_loaded"), F.coalesce("_rows", F.lit(0)).alias("_rows")
    )
    j = idx.join(loaded, on=["path", "modification_time"], how="left")
    status = (
        F.when(~F.col("is_json"), F.lit(IGNORED))
        .when(F.col("reason").isNotNull(), F.lit(QUARANTINED))
        .when(F.col("_loaded"), F.lit(LOADED))
        .otherwise(F.lit(SUPERSEDED))
    )
    return j.select(
        "path",
        "modification_time",
        "match_id",
        status.alias("status"),
        F.when(F.col("_loaded"), F.col("_rows")).otherwise(F.lit(0)).cast("bigint").alias("delivery_rows"),
    )
