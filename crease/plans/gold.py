"""The gold layer as one lazily built set of DataFrames.

:class:`Gold` wires the operators together from the input tables: silver from
deliveries, the innings rollups from silver, careers from the innings rows,
deviation scores from careers and recent form, and narratives from the feed
and the model replies.  Each table is built once per object and shared by
everything downstream.

Several gold tables read silver and the innings rollups more than once
(totals, rolling form and recent form each need the innings rows).  Because
each consumer prunes different columns, Spark cannot reuse one exchange for
all of them and would rebuild silver per consumer.  With ``stage_dir`` set,
silver and the two innings tables are written once as Parquet under that
folder and read back, and so are the careers.  A job that needs one side only
(``shared=False``) stages its innings table alone, never silver.  Staging also cuts the lineage so a lost executor re-reads
a stored table instead of recomputing from the raw deliveries.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from crease import config
from crease.operators import anomaly, batting, bowling, narration
from crease.sources.tables import Inputs


def now_text() -> str:
    """ISO timestamp text of this moment (UTC, no zone), the default run_ts."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()


class Gold:
    def __init__(
        self,
        inputs: Inputs,
        run_ts: str | None = None,
        thresholds: config.Thresholds = config.DEFAULT,
        deliveries: DataFrame | None = None,
        stage_dir: str | None = None,
        shared: bool = True,
    ):
        self.inputs = inputs
        self.run_ts = run_ts or now_text()
        self.t = thresholds
        self._deliveries = deliveries
        self.stage_dir = stage_dir
        self.shared = shared

    def _stage(self, name: str, df: DataFrame, always: bool = True) -> DataFrame:
        """Write ``df`` once under the stage folder and read it back; unless
        ``always``, only if several tables are built from it (``shared``)."""
        if self.stage_dir is None or not (always or self.shared):
            return df
        path = f"{self.stage_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.inputs.spark.read.schema(df.schema).parquet(path)

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._deliveries if self._deliveries is not None else self.inputs.deliveries

    @cached_property
    def silver(self) -> DataFrame:
        return self._stage("silver", silver.enrich(self.deliveries, self.t, silver.tasks_for(self.deliveries)), always=False)

    @cached_property
    def batter_innings(self) -> DataFrame:
        return self._stage("batter_innings", batting.innings_rows(self.silver))

    @cached_property
    def batter_by_match(self) -> DataFrame:
        return self.batter_innings.select(*batting.BY_MATCH_COLUMNS)

    @cached_property
    def batter_career(self) -> DataFrame:
        return self._stage("batter_career", batting.career(self.batter_innings, self.inputs.registry, self.t), always=False)

    @cached_property
    def batter_by_phase(self) -> DataFrame:
        return batting.by_phase(self.silver, self.t)

    @cached_property
    def phase_momentum(self) -> DataFrame:
        return batting.phase_momentum(self.silver, self.t)

    @cached_property
    def matchup(self) -> DataFrame:
        return batting.matchup(self.silver, self.t)

    @cached_property
    def bowler_by_match(self) -> DataFrame:
        return self._stage("bowler_innings", bowling.by_match(self.silver))

    @cached_property
    def bowler_career(self) -> DataFrame:
        return self._stage("bowler_career", bowling.career(self.bowler_by_match, self.inputs.registry, self.t), always=False)

    @cached_property
    def bowler_by_phase(self) -> DataFrame:
        return bowling.by_phase(self.silver, self.t)

    @cached_property
    def recent_batter(self) -> DataFrame:
        return batting.recent_form(self.batter_by_match, self.t)

    @cached_property
    def recent_bowler(self) -> DataFrame:
        return bowling.recent_form(self.bowler_by_match, self.t)

    @cached_property
    def batter_scores(self) -> DataFrame:
        return anomaly.batter_scores(self.recent_batter, self.batter_career, self.run_ts, self.t)

    @cached_property
    def bowler_scores(self) -> DataFrame:
        return anomaly.bowler_scores(self.recent_bowler, self.bowler_career, self.run_ts, self.t)

    @cached_property
    def anomaly_feed(self) -> DataFrame:
        return anomaly.feed(self.batter_scores, self.bowler_scores)

    @cached_property
    def narratives(self) -> DataFrame:
        return narration.narrate(self.anomaly_feed, self.inputs.model_replies)

    @cached_property
    def actions(self) -> DataFrame:
        return narration.actions(self.narratives, self.run_ts, self.t)
