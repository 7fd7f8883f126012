"""Ratings of batters and bowlers that allow for the strength of their opponents.

Each ball's runs are modelled as mean + batter's value + bowler's value, with a
penalty on large values, so players with few balls stay near the mean.  The
least-squares solution comes from conjugate gradients: batters' values are
expressed through bowlers', and each step multiplies by the table of
batter-bowler pairs with two joins and two aggregates.  Balls are summed to pairs
once.  Players' values stay in Spark; only a few totals reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.batting import legal_balls
from crease.sources.sinks import new_run_dir, store


def opponent_adjusted(silver: DataFrame, penalty: float = 30.0, tolerance: float = 1e-7) -> DataFrame:
    """(entity_type, player_id, player, balls, raw_rate, adjusted_rate) of every batter and bowler id, in runs per 100 balls."""
    folder = new_run_dir(silver.sparkSession, "ratings")
    known = legal_balls(silver).filter("batter_id is not null and bowler_id is not null")
    sums = [F.count("*").alias("n"), F.sum("runs_batter").alias("runs"), F.min("batter").alias("batter"), F.min("bowler").alias("bowler")]
    pairs = store(known.groupBy("batter_id", "bowler_id").agg(*sums), f"{folder}/pairs")
    total = pairs.agg(F.sum("runs"), F.sum("n")).first()
    mean = total[0] / total[1] if total[1] else 0.0

    def side(role: str) -> DataFrame:
        """Balls, runs, and runs above the mean of each player in ``role``."""
        rows = pairs.groupBy(f"{role}_id").agg(F.min(role).alias("player"), F.sum("n").alias("balls"), F.sum("runs").alias("runs"))
        return rows.withColumns({"weight": F.col("balls") + penalty, "above": F.col("runs") - mean * F.col("balls")})

    batters, bowlers = store(side("batter"), f"{folder}/batters"), store(side("bowler"), f"{folder}/bowlers")

    def spread(values: DataFrame, source: str, target: str) -> DataFrame:
        """For each player of ``target``, the sum of ``v`` over the balls shared with players of ``source``."""
        return pairs.join(values.select(f"{source}_id", "v"), f"{source}_id").groupBy(f"{target}_id").agg(F.sum(F.col("n") * F.col("v")).alias("s"))

    from_batters = spread(batters.withColumn("v", F.col("above") / F.col("weight")), "batter", "bowler")
    start = bowlers.join(from_batters, "bowler_id").withColumns({"w": F.lit(0.0), "r": F.col("above") - F.col("s")})
    state = start.withColumn("p", F.col("r") / F.col("weight")).select("bowler_id", "weight", "w", "r", "p")
    state, step = store(state, f"{folder}/0"), 0
    size = state.agg(F.sum(F.col("r") * F.col("p")), F.max(F.abs("p"))).first()
    while size[1] is not None and size[1] > tolerance:
        step += 1
        met = spread(state.withColumn("v", F.col("p")), "bowler", "batter").join(batters, "batter_id")
        back = spread(met.withColumn("v", F.col("s") / F.col("weight")), "batter", "bowler")
        state = state.join(back, "bowler_id").withColumn("q", F.col("weight") * F.col("p") - F.col("s")).drop("s")
        state = store(state, f"{folder}/{step}")
        a = size[0] / state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        state = state.withColumns({"w": F.col("w") + a * F.col("p"), "r": F.col("r") - a * F.col("q")}).drop("q")
        z = F.col("r") / F.col("weight")
        now = state.agg(F.sum(F.col("r") * z), F.max(F.abs(z))).first()
        state, size = state.withColumn("p", z + (now[0] / size[0]) * F.col("p")), now

    of_bowlers = bowlers.join(state.select("bowler_id", F.col("w").alias("value")), "bowler_id")
    faced = spread(of_bowlers.withColumn("v", F.col("value")), "bowler", "batter")
    of_batters = batters.join(faced, "batter_id").withColumn("value", (F.col("above") - F.col("s")) / F.col("weight"))

    def rated(rows: DataFrame, role: str) -> DataFrame:
        rates = [(100.0 * F.col("runs") / F.col("balls")).alias("raw_rate"), (100.0 * (mean + F.col("value"))).alias("adjusted_rate")]
        return rows.select(F.lit(role).alias("entity_type"), F.col(f"{role}_id").alias("player_id"), "player", "balls", *rates)

    return rated(of_batters, "batter").unionByName(rated(of_bowlers, "bowler"))
