"""What the career tables said after each day of landings.

The state kept between runs is one row for each player, match and version of the
match, with the days on which that version counted.  A correction ends the old
version's row and adds its own, so careers of any day add up from the rows that were
valid on it.  A run loads only files that no earlier run has seen and works out
careers only for their players, on their days.

Every run writes a new folder and is listed in ``runs`` when it is complete, so a
run that breaks off leaves the last complete one in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease import config
from crease.operators import batting, bowling, silver
from crease.operators.careers import totals_on_days
from crease.operators.ordering import latest_rows
from crease.plans.gold import Gold
from crease.plans.refresh import listed_files
from crease.sources import documents, sinks

# Values that history keeps: their name, then the career column for batters and for bowlers.
KEPT = {
    "matches": ("matches", "matches"),
    "total": ("runs", "wickets"),
    "rate": ("strike_rate", "economy"),
    "rolling_rate": ("rolling_avg_sr", "rolling_avg_economy"),
    "form_trajectory": ("form_trajectory", "form_trajectory"),
}
ROLES = ("batter", "bowler")


def update_history(inputs, warehouse: str, t: config.Thresholds = config.DEFAULT) -> DataFrame:
    """Bring the stored history up to date with the landing folder and return it.

    Starts anew if the deliveries have changed, if a file has gone, or if one turns up
    with a day that the history has passed."""
    spark = inputs.spark
    idx = sinks.store(documents.index(inputs.match_files), f"{warehouse}/landing_index")
    sinks.overwrite(documents.quarantine(idx), f"{warehouse}/quarantine")
    files = listed_files(inputs, idx)
    runs = sinks.read_if_stored(spark, f"{warehouse}/runs")
    last = runs.orderBy(F.desc("run")).first() if runs is not None else None
    done = spark.read.parquet(f"{warehouse}/run-{last['run']}/files") if last else None
    new = files.join(done, ["path", "modification_time"], "left_anti") if last else files
    if last:
        gone = done.join(files, ["path", "modification_time"], "left_anti")
        passed = new.filter(F.lit(last["last_day"]).isNull() | (F.to_date("modification_time") <= F.lit(last["last_day"])) | ~F.col("is_landed"))
        if gone.isEmpty() and new.isEmpty():
            return spark.read.parquet(f"{warehouse}/run-{last['run']}/career_history")
        if not gone.isEmpty() or not passed.isEmpty():
            last, new = None, files

    home = f"{warehouse}/run-{(runs.agg(F.max('run')).first()[0] if runs is not None else 0) + 1}"
    counting = idx.join(new.filter("is_landed"), ["path", "modification_time"], "left_semi").filter("is_json and reason is null")
    versions = counting.groupBy("match_id", F.to_date("modification_time").alias("since")).agg(F.max(F.struct("modification_time", "path")).alias("v"))
    following = F.lead("since").over(Window.partitionBy("match_id").orderBy("since"))
    versions = sinks.store(versions.select("match_id", "since", following.alias("until"), "v.*"), f"{home}/versions")
    landed = _landed_silver(inputs.match_files, versions, t)
    landed = sinks.store(landed, f"{home}/landed_silver")

    stored = None if last else Gold(inputs, thresholds=t, stage_dir=f"{home}/stage")
    history = None
    for role in ROLES:
        steps = batting if role == "batter" else bowling
        fresh = (batting.innings_rows if role == "batter" else bowling.by_match)(landed)
        fresh = fresh.withColumns({"match_id": _untagged("match_id"), "since": F.left("match_id", F.lit(10)).cast("date")})
        fresh = fresh.join(versions.select("match_id", "since", "until"), ["match_id", "since"])
        if last:
            before = spark.read.parquet(f"{warehouse}/run-{last['run']}/{role}_innings")
            old = spark.read.parquet(f"{warehouse}/run-{last['run']}/career_history").filter(F.col("entity_type") == role)
        else:
            innings = stored.batter_innings if role == "batter" else stored.bowler_by_match
            before = innings.withColumns({"since": F.lit(None).cast("date"), "until": F.lit(None).cast("date")})
            old = career_values(steps.career_core(innings, t), role).select(F.lit(role).alias("entity_type"), "player", "player_id", _day(None, "valid_from"), _day(None, "valid_to"), *KEPT)
        replaced = versions.groupBy("match_id").agg(F.min("since").alias("_ends"))
        closed = before.join(replaced, "match_id", "left").withColumn("until", F.coalesce("until", "_ends")).drop("_ends")
        state = sinks.store(closed.unionByName(fresh), f"{home}/{role}_innings")
        runs_of_role = _advanced(state, old, versions.agg(F.min("since")).first()[0], role, steps, t)
        history = runs_of_role if history is None else history.unionByName(runs_of_role)
    history = sinks.store(history, f"{home}/career_history")
    sinks.overwrite(files, f"{home}/files")
    last_day = files.filter("is_landed").agg(F.to_date(F.max("modification_time")).alias("last_day"))
    sinks.append(last_day.select(F.lit(int(home.rpartition("-")[2])).alias("run"), "last_day"), f"{warehouse}/runs")
    return history


def _day(value: str | None, name: str) -> Column:
    return F.lit(value).cast("date").alias(name)


def _untagged(col: str) -> Column:
    return F.substring(F.col(col), 12, 1 << 30)


def _landed_silver(match_files: DataFrame, versions: DataFrame, t: config.Thresholds) -> DataFrame:
    """Silver rows of all versions; match ids carry the day of the version, which keeps versions apart."""
    docs = documents.load_chosen(match_files, versions.select("match_id", "since", "path", "modification_time"))
    day = F.to_date("modification_time").cast("string")
    return silver.enrich(documents.flatten(docs.withColumn("match_id", F.concat(day, F.lit("|"), "match_id"))), t)


def career_values(career: DataFrame, role: str) -> DataFrame:
    """Player and kept values of each row of a career table."""
    values = [F.col(pair[role == "bowler"]).alias(name) for name, pair in KEPT.items()]
    return career.select(F.col(role).alias("player"), F.col(f"{role}_id").alias("player_id"), *values)


def _advanced(state: DataFrame, old: DataFrame, first_day, role: str, steps, t: config.Thresholds) -> DataFrame:
    """``old`` history of a role with everything that happened from ``first_day`` on."""
    name, id_col = F.col(role), F.col(f"{role}_id")

    def key(player: Column, player_id: Column) -> Column:
        # Form follows the id over all its names; players without an id are told apart by name.
        return F.coalesce(F.concat(F.lit("id "), player_id), F.concat(F.lit("name "), player), F.lit("")).alias("key")

    keyed = state.withColumn("key", key(name, id_col))
    days = keyed.select("key", F.explode(F.array("since", "until")).alias("day")).filter(F.col("day") >= F.lit(first_day)).distinct()
    changed = keyed.join(days.select("key").distinct(), "key", "left_semi")

    # Ids and names carry the day, so the career steps treat a player on two days as two players.
    def on_day(df: DataFrame) -> DataFrame:
        tag = F.concat(F.col("day").cast("string"), F.lit("|"))
        no_name = F.concat(tag, F.when(name.isNull(), "-").otherwise(F.concat(F.lit("+"), name)))
        return df.withColumns({role: F.when(id_col.isNull(), no_name).otherwise(name), f"{role}_id": F.concat(tag, id_col)})

    looked_at = changed.select("key", *steps.PLAYER).distinct().join(days, "key").drop("key")
    totals = totals_on_days(changed, steps, looked_at).filter(F.col("day") >= F.lit(first_day))

    # Of the innings that always counted, only the latest can be part of a player's form on any day.
    with_id = changed.filter(id_col.isNotNull())
    always = F.col("since").isNull() & F.col("until").isNull()
    candidates = latest_rows(with_id.filter(always), f"{role}_id", batting.latest_order(role, steps.TIE_BREAKERS), t.rolling_rows).drop("_n")
    dated = candidates.unionByName(with_id.filter(~always)).join(days, "key")
    valid = dated.filter((F.col("since").isNull() | (F.col("since") <= F.col("day"))) & (F.col("until").isNull() | (F.col("until") > F.col("day"))))
    careers = steps.with_form(steps.career_rates(on_day(totals), t), steps.current_form(on_day(valid), t), t)
    careers = career_values(careers, role)
    tagged = F.coalesce("player_id", "player")
    plain = F.when(F.col("player_id").isNotNull(), F.col("player")).when(F.substring("player", 12, 1) == "+", F.substring("player", 13, 1 << 30))
    careers = careers.withColumns({"day": F.left(tagged, F.lit(10)).cast("date"), "player": plain, "player_id": _untagged("player_id")})

    # A player's row is looked at on each of these days; days without a row end a run.
    open_rows = old.filter("valid_to is null").withColumn("key", key(F.col("player"), F.col("player_id"))).join(days.select("key").distinct(), "key", "left_semi")
    seen = [F.struct(*KEPT).alias("value"), key(F.col("player"), F.col("player_id"))]
    found = careers.select("player", "player_id", "day", *seen)
    players = found.select("player", "player_id", "key").union(open_rows.select("player", "player_id", "key")).distinct()
    looks = players.join(days, "key").select("player", "player_id", "day", F.lit(None).cast(found.schema["value"].dataType).alias("value"))
    looks = looks.union(found.drop("key")).groupBy("player", "player_id", "day").agg(F.max("value").alias("value"))
    looks = looks.union(open_rows.select("player", "player_id", F.col("valid_from").alias("day"), F.struct(*KEPT)))
    order = Window.partitionBy("player", "player_id").orderBy(F.asc_nulls_first("day"))
    changes = looks.withColumns({"before": F.lag("value").over(order), "place": F.row_number().over(order)}).filter(
        (F.col("place") == 1) | ~F.col("value").eqNullSafe(F.col("before"))
    )
    runs = changes.withColumn("valid_to", F.date_sub(F.lead("day").over(order), 1)).filter("value is not null")
    runs = runs.select(F.lit(role).alias("entity_type"), "player", "player_id", F.col("day").alias("valid_from"), "valid_to", "value.*")
    kept = old.withColumn("key", key(F.col("player"), F.col("player_id"))).join(days.select("key").distinct().withColumn("changed", F.lit(True)), "key", "left")
    return kept.filter("changed is null or valid_to is not null").select(*runs.columns).unionByName(runs)
