"""Runnable queries: each takes a SparkSession and the folder holding the
input tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Parameters that a
report needs (a run timestamp, a player name, a threshold) are keyword
arguments with defaults; name lookups without a name pick a player from the
data (see :mod:`crease.plans.serving`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease import config
from crease.operators import anomaly, audit, backtest, batting, bowling, changepoints, claims, corrections, drift, estimates, narration, profiles, quality, ratings, silver, winning
from crease.plans import history, incremental, pages, refresh, serving
from crease.plans.gold import Gold, now_text
from crease.sources import documents, sinks
from crease.sources.tables import Inputs
from crease.streaming import ingest, live


def _gold(spark: SparkSession, base_dir: str, run_ts: str | None = None, thresholds: config.Thresholds = config.DEFAULT) -> Gold:
    """Gold tables built straight from the inputs (one consumer of silver)."""
    return Gold(Inputs(spark, base_dir), run_ts, thresholds)


def _staged(spark: SparkSession, base_dir: str, run_ts: str | None = None, thresholds: config.Thresholds = config.DEFAULT) -> Gold:
    """Gold tables over silver and innings rollups written once under the
    shared folder, for queries that read them several times."""
    return Gold(Inputs(spark, base_dir), run_ts, thresholds, stage_dir=sinks.new_run_dir(spark, "stage"))


def _one_side(spark: SparkSession, base_dir: str, run_ts: str | None = None) -> Gold:
    """Gold tables for queries about batters or bowlers alone: silver has one
    reader, so only the innings rollup is written."""
    return Gold(Inputs(spark, base_dir), run_ts, stage_dir=sinks.new_run_dir(spark, "stage"), shared=False)


def _home(spark: SparkSession, base_dir: str, warehouse: str | None) -> str:
    """Where a job stores its table or log: ``warehouse``, or the folder kept for the tables of ``base_dir``."""
    return warehouse or sinks.warehouse_dir(spark, base_dir)


# ---------------------------------------------------------------- silver


def silver_enrich(spark: SparkSession, base_dir: str, run_ts: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Male T20 balls outside super overs with typed flags and positions; stores the table and logs its checks."""
    home, g = _home(spark, base_dir, warehouse), _gold(spark, base_dir, run_ts)
    stored = sinks.store(g.silver, f"{home}/silver", refresh.SILVER_FOLDERS, refresh.SILVER_CLUSTER, silver.tasks_for(g.deliveries))
    refresh.log_checks(quality.silver_checks(stored, g.deliveries, g.run_ts), home, g.run_ts)
    return stored


def silver_phase_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.phase_distribution(_gold(spark, base_dir).silver)


def batting_position_running(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.running_positions(_gold(spark, base_dir).silver)


# ---------------------------------------------------------------- batting


def gold_batter_by_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return _gold(spark, base_dir).batter_by_match


def batter_match_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return batting.match_distribution(_gold(spark, base_dir).batter_by_match)


def innings_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    return batting.milestones(_gold(spark, base_dir).batter_by_match)


def form_rolling_batter(spark: SparkSession, base_dir: str) -> DataFrame:
    return batting.rolling_form(_gold(spark, base_dir).batter_by_match)


def gold_batter_career(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Career table of batters with registry keys, stored in one write."""
    return sinks.store(_one_side(spark, base_dir).batter_career, f"{_home(spark, base_dir, warehouse)}/batter_career")


def gold_batter_by_phase(spark: SparkSession, base_dir: str) -> DataFrame:
    return _gold(spark, base_dir).batter_by_phase


def gold_phase_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    return _gold(spark, base_dir).phase_momentum


def gold_matchup(spark: SparkSession, base_dir: str) -> DataFrame:
    return _gold(spark, base_dir).matchup


def recent_form_batter(spark: SparkSession, base_dir: str) -> DataFrame:
    return _gold(spark, base_dir).recent_batter


def batter_vs_team_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return batting.vs_team(_gold(spark, base_dir).batter_by_match)


# ---------------------------------------------------------------- bowling


def gold_bowler_by_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return _gold(spark, base_dir).bowler_by_match


def bowler_match_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return bowling.match_distribution(_gold(spark, base_dir).bowler_by_match)


def form_rolling_bowler(spark: SparkSession, base_dir: str) -> DataFrame:
    return bowling.rolling_form(_gold(spark, base_dir).bowler_by_match)


def gold_bowler_career(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Career table of bowlers with registry keys, stored in one write."""
    return sinks.store(_one_side(spark, base_dir).bowler_career, f"{_home(spark, base_dir, warehouse)}/bowler_career")


def gold_bowler_by_phase(spark: SparkSession, base_dir: str) -> DataFrame:
    return _gold(spark, base_dir).bowler_by_phase


def recent_form_bowler(spark: SparkSession, base_dir: str) -> DataFrame:
    return _gold(spark, base_dir).recent_bowler


def bowler_opponent_by_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return bowling.opponents(_gold(spark, base_dir).silver)


def bowler_wicket_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    return bowling.wicket_kinds(_gold(spark, base_dir).silver)


# ---------------------------------------------------------------- registry


def gold_registry_enrich(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Registry keys of every career batter and bowler, one row each; stores both career tables with them."""
    g, home = _staged(spark, base_dir), _home(spark, base_dir, warehouse)
    g.batter_career = sinks.store(g.batter_career, f"{home}/batter_career")
    g.bowler_career = sinks.store(g.bowler_career, f"{home}/bowler_career")
    cols = ["unique_name", "key_cricinfo", "key_cricketarchive", "cricinfo_url"]
    bat = g.batter_career.select(F.lit("batter").alias("entity_type"), F.col("batter").alias("player"), F.col("batter_id").alias("player_id"), *cols)
    bowl = g.bowler_career.select(F.lit("bowler").alias("entity_type"), F.col("bowler").alias("player"), F.col("bowler_id").alias("player_id"), *cols)
    return bat.unionByName(bowl).withColumn("has_url", F.col("cricinfo_url").isNotNull())


def registry_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    g = _staged(spark, base_dir)
    return profiles.registry_coverage(g.silver, g.inputs.registry)


# ---------------------------------------------------------------- anomalies


def anomaly_batter_scores(spark: SparkSession, base_dir: str, run_ts: str | None = None) -> DataFrame:
    return _one_side(spark, base_dir, run_ts).batter_scores


def anomaly_bowler_scores(spark: SparkSession, base_dir: str, run_ts: str | None = None) -> DataFrame:
    return _one_side(spark, base_dir, run_ts).bowler_scores


def gold_anomaly_feed(spark: SparkSession, base_dir: str, run_ts: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Deviation of every career player's recent form from their own baseline, stored as one feed."""
    return sinks.store(_staged(spark, base_dir, run_ts).anomaly_feed, f"{_home(spark, base_dir, warehouse)}/anomaly_feed")


def anomaly_flag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomaly.flag_counts(_staged(spark, base_dir).anomaly_feed)


def anomaly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The anomaly feed as it was at each month's end, and whether each flagged change of form lasted."""
    g = _staged(spark, base_dir)
    return backtest.replay(g.batter_innings, g.bowler_by_match)


def opponent_adjusted_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs per 100 balls of every batter and bowler, allowing for the opponents they faced."""
    return ratings.opponent_adjusted(_gold(spark, base_dir).silver)


# ---------------------------------------------------------------- narration and routing


def narrate_parse_replies(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Flagged players with their latest parsed model reply; stores the narratives."""
    return sinks.store(_staged(spark, base_dir).narratives, f"{_home(spark, base_dir, warehouse)}/narratives")


def narrate_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text model's prompt for every flagged player."""
    return narration.prompts(_staged(spark, base_dir).anomaly_feed)


def matchup_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text model's prompt for every batter-bowler pair."""
    return narration.matchup_prompts(_gold(spark, base_dir).matchup)


def reply_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    g = _staged(spark, base_dir)
    return narration.reply_coverage(narration.narrate_with_reply(g.anomaly_feed, g.inputs.model_replies))


def route_actions(spark: SparkSession, base_dir: str, run_ts: str | None = None, warehouse: str | None = None) -> DataFrame:
    """The run's routing decisions, appended to the action audit log."""
    g = _staged(spark, base_dir, run_ts)
    return refresh.log_actions(g.actions, _home(spark, base_dir, warehouse), g.run_ts)


def route_alerts(spark: SparkSession, base_dir: str, run_ts: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Players routed to ALERT in this run; rewrites the alerts table, also when there are none."""
    g = _staged(spark, base_dir, run_ts)
    return sinks.store(narration.routed(g.narratives, "ALERT", g.run_ts, g.t), f"{_home(spark, base_dir, warehouse)}/alerts")


def route_watchlist(spark: SparkSession, base_dir: str, run_ts: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Players routed to WATCHLIST in this run; rewrites the watchlist table, also when there are none."""
    g = _staged(spark, base_dir, run_ts)
    return sinks.store(narration.routed(g.narratives, "WATCHLIST", g.run_ts, g.t), f"{_home(spark, base_dir, warehouse)}/watchlist")


def route_run_summary(spark: SparkSession, base_dir: str, run_ts: str | None = None) -> DataFrame:
    g = _staged(spark, base_dir, run_ts)
    return narration.run_summary(g.actions, g.run_ts)


# ---------------------------------------------------------------- audit log


def action_decision_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.decision_distribution(Inputs(spark, base_dir).agent_actions)


def action_history_by_player(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.history_by_player(Inputs(spark, base_dir).agent_actions)


def action_log_latest_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.latest_run(Inputs(spark, base_dir).agent_actions)


def alert_status_high(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    return audit.recent_count(Inputs(spark, base_dir).agent_actions, "ALERT", now, "alert_count", 0)


def alert_status_watchlist(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    return audit.recent_count(Inputs(spark, base_dir).agent_actions, "WATCHLIST", now, "watchlist_count", 5)


def dash_recent_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.recent_alerts(Inputs(spark, base_dir).agent_actions)


# ---------------------------------------------------------------- quality


def bronze_quality_checks(spark: SparkSession, base_dir: str, run_ts: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Checks of the delivery table, appended to the quality log."""
    g = _gold(spark, base_dir, run_ts)
    return refresh.log_checks(quality.bronze_checks(g.deliveries, g.run_ts), _home(spark, base_dir, warehouse), g.run_ts, ["bronze"])


def silver_quality_checks(spark: SparkSession, base_dir: str, run_ts: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Checks of the silver table, appended to the quality log."""
    g = _gold(spark, base_dir, run_ts)
    return refresh.log_checks(quality.silver_checks(g.silver, g.deliveries, g.run_ts), _home(spark, base_dir, warehouse), g.run_ts, ["silver"])


def gold_quality_checks(spark: SparkSession, base_dir: str, run_ts: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Checks of the gold tables, appended to the quality log."""
    g = _staged(spark, base_dir, run_ts)
    checks = quality.gold_checks(
        g.batter_career,
        g.bowler_career,
        g.batter_by_match,
        g.bowler_by_match,
        g.batter_by_phase,
        g.phase_momentum,
        g.matchup,
        g.anomaly_feed,
        g.run_ts,
    )
    return refresh.log_checks(checks, _home(spark, base_dir, warehouse), g.run_ts, refresh.GOLD_TABLES)


# ---------------------------------------------------------------- profiles


def bronze_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.table_profile(Inputs(spark, base_dir).deliveries)


def duplicate_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.repeated_loads(Inputs(spark, base_dir).deliveries)


def venue_scoring_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.venue_profile(_gold(spark, base_dir).silver)


def event_season_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.event_season(_gold(spark, base_dir).silver)


def innings_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.innings_totals(Inputs(spark, base_dir).deliveries)


def match_result_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.match_results(Inputs(spark, base_dir).deliveries)


def toss_decision_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.toss_outcome(_gold(spark, base_dir).silver)


def partnership_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.partnerships(_gold(spark, base_dir).silver)


def approx_distinct_batters_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.approx_batters_by_season(_gold(spark, base_dir).silver)


def approx_match_sr_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.approx_sr_quantiles(_gold(spark, base_dir).batter_by_match)


# ---------------------------------------------------------------- dashboards and leaderboards


def dash_batter_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.dash_batter_kpis(_one_side(spark, base_dir).batter_career)


def dash_bowler_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.dash_bowler_kpis(_one_side(spark, base_dir).bowler_career)


def dash_batter_table_top50(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.dash_batter_table(_one_side(spark, base_dir).batter_career)


def dash_bowler_table_top50(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.dash_bowler_table(_one_side(spark, base_dir).bowler_career)


def dash_batter_phase_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.dash_batter_phase_averages(_gold(spark, base_dir).batter_by_phase)


def dash_bowler_phase_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.dash_bowler_phase_averages(_gold(spark, base_dir).bowler_by_phase)


def dash_anomaly_top50(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.dash_anomaly_top50(_staged(spark, base_dir).narratives)


def dash_severity_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.dash_severity_mix(_staged(spark, base_dir).narratives)


def leader_top_run_scorers(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.leader_top_run_scorers(_one_side(spark, base_dir).batter_career)


def leader_top_wicket_takers(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.leader_top_wicket_takers(_one_side(spark, base_dir).bowler_career)


def leader_hot_form(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.leader_hot_form(_staged(spark, base_dir).anomaly_feed)


def leader_death_specialists(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.leader_death_specialists(_gold(spark, base_dir).batter_by_phase)


# ---------------------------------------------------------------- player pages


def serve_player_list_batters(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.player_list(_one_side(spark, base_dir).batter_career, "batter", "batter_id")


def serve_player_list_bowlers(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.player_list(_one_side(spark, base_dir).bowler_career, "bowler", "bowler_id")


def serve_batter_card(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    return serving.batter_card(_one_side(spark, base_dir).batter_career, name)


def serve_batter_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.batter_role(_gold(spark, base_dir).batter_by_match)


def serve_batter_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.batter_milestones_by_name(_gold(spark, base_dir).batter_by_match)


def serve_batter_trend(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    g = _one_side(spark, base_dir)
    return serving.batter_trend(g.batter_by_match, g.batter_career, name)


def serve_batter_phase_split(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    g = _staged(spark, base_dir)
    return serving.batter_phase_split(g.batter_by_phase, g.batter_career, name)


def serve_bowler_card(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    return serving.bowler_card(_one_side(spark, base_dir).bowler_career, name)


def serve_bowler_trend(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    g = _one_side(spark, base_dir)
    return serving.bowler_trend(g.bowler_by_match, g.bowler_career, name)


def serve_bowler_phase_split(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    g = _staged(spark, base_dir)
    return serving.bowler_phase_split(g.bowler_by_phase, g.bowler_career, name)


def serve_narrative_lookup(spark: SparkSession, base_dir: str, name: str | None = None, entity_type: str | None = None) -> DataFrame:
    return serving.narrative_lookup(_staged(spark, base_dir).narratives, name, entity_type)


def serve_anomaly_feed_filtered(
    spark: SparkSession, base_dir: str, threshold: float = 0.5, signal: str = "ALL", entity: str = "ALL"
) -> DataFrame:
    return serving.anomaly_feed_filtered(_staged(spark, base_dir).narratives, threshold, signal, entity)


def serve_verdict_headline(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.verdict_headline(_staged(spark, base_dir).narratives)


def serve_form_summary_text(spark: SparkSession, base_dir: str) -> DataFrame:
    g = _staged(spark, base_dir)
    return serving.form_summary_text(g.batter_career, g.narratives)


def serve_bowling_summary_text(spark: SparkSession, base_dir: str) -> DataFrame:
    g = _staged(spark, base_dir)
    return serving.bowling_summary_text(g.bowler_career, g.narratives)


def serve_head_to_head(spark: SparkSession, base_dir: str, batter_name: str | None = None, bowler_name: str | None = None) -> DataFrame:
    return serving.head_to_head(_gold(spark, base_dir).matchup, batter_name, bowler_name)


def serve_matchup_brief(spark: SparkSession, base_dir: str, batter_name: str | None = None, bowler_name: str | None = None) -> DataFrame:
    return serving.matchup_brief(serving.head_to_head(_gold(spark, base_dir).matchup, batter_name, bowler_name))


def serve_dangermen(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.dangermen(_gold(spark, base_dir).matchup)


def publish_player_pages(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """One nested record for each career player's page, stored for single lookups."""
    return sinks.store(pages.player_pages(_staged(spark, base_dir)), f"{_home(spark, base_dir, warehouse)}/player_pages")


def serve_trend_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    g = _one_side(spark, base_dir)
    return serving.trend_bands(g.batter_by_match, g.batter_career)


# ---------------------------------------------------------------- ingestion


def bronze_ingest_match_files(spark: SparkSession, base_dir: str, run_ts: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Delivery rows of the landing documents.

    Stores them and the unreadable documents, and logs the checks of the new table."""
    home, files, run_ts = f"{_home(spark, base_dir, warehouse)}/landed", Inputs(spark, base_dir).match_files, run_ts or now_text()
    idx = sinks.store(documents.index(files), f"{home}/landing_index")
    sinks.overwrite(documents.quarantine(idx), f"{home}/quarantine")
    bronze = sinks.store(documents.ingest(files, idx), f"{home}/bronze", refresh.BRONZE_FOLDERS)
    refresh.log_checks(quality.bronze_checks(bronze, run_ts), home, run_ts)
    return bronze


def ingest_quarantine(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Landing documents that cannot be read, stored as the quarantine table."""
    found = documents.quarantine(documents.index(Inputs(spark, base_dir).match_files))
    return sinks.store(found, f"{_home(spark, base_dir, warehouse)}/quarantine")


def ingest_file_audit(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """What became of every landing file, stored as the file audit."""
    return sinks.store(documents.file_audit(Inputs(spark, base_dir).match_files), f"{_home(spark, base_dir, warehouse)}/file_audit")


def bronze_upsert_match_files(spark: SparkSession, base_dir: str, warehouse: str | None = None, previous: str | None = None) -> DataFrame:
    """The delivery table, or the merged table of the run in ``previous``, with the landing documents merged in."""
    return refresh.merge_bronze(Inputs(spark, base_dir), warehouse or sinks.warehouse_dir(spark, base_dir, "merged"), previous)


# ---------------------------------------------------------------- whole runs and streams


def correction_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balls that re-delivered matches add, remove or change, to be read before the merge."""
    i = Inputs(spark, base_dir)
    return corrections.correction_diff(i.deliveries, i.match_files)


def form_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of steady form in every career of ten innings or more."""
    g = _staged(spark, base_dir)
    batters = changepoints.stretches(g.batter_innings, "batter", batting.TIE_BREAKERS)
    return batters.union(changepoints.stretches(g.bowler_by_match, "bowler", bowling.TIE_BREAKERS))


def matchup_dismissal_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each bowler is to dismiss each batter, with an interval."""
    return estimates.dismissal_estimates(_gold(spark, base_dir).silver)


def win_probability_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the balls of each batter and bowler changed the chance of winning."""
    return winning.win_impact(_staged(spark, base_dir).silver)


def narrative_number_check(spark: SparkSession, base_dir: str, run_ts: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Numbers in each narrative that the data does not hold.

    Stores the alerts that may go out and, for review, those held back."""
    g, home = _staged(spark, base_dir, run_ts), _home(spark, base_dir, warehouse)
    checked = sinks.store(claims.check_numbers(narration.decide(g.narratives, g.t), g.anomaly_feed), f"{home}/number_checks")
    alerts = narration.routed(g.narratives, "ALERT", g.run_ts, g.t)
    held = checked.filter(F.col("decision") == claims.HELD)
    on = [alerts[c].eqNullSafe(held[c]) for c in claims.KEY]
    sinks.overwrite(alerts.join(held, on, "left_anti"), f"{home}/alerts_checked")
    sinks.overwrite(alerts.join(held, on, "left_semi"), f"{home}/alerts_held")
    return checked


def landing_drift_report(spark: SparkSession, base_dir: str, run_ts: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Measures of newly landed innings whose distribution differs from the stored ones; logged as quality checks."""
    i, home, run_ts = Inputs(spark, base_dir), _home(spark, base_dir, warehouse), run_ts or now_text()
    idx = sinks.store(documents.index(i.match_files), f"{home}/drift_index")
    chosen = documents.chosen_versions(idx)
    months = chosen.select("match_id", F.date_format("modification_time", "yyyy-MM").alias("landing_month"))
    landed = silver.enrich(documents.ingest(i.match_files, idx)).join(months, "match_id")
    stored = silver.enrich(i.deliveries.join(chosen.select("match_id"), "match_id", "left_anti"))
    found = sinks.store(drift.drift(landed, stored), f"{home}/landing_drift")
    checks = found.select(
        F.lit(run_ts).alias("run_ts"),
        F.lit("landed_innings").alias("table_name"),
        F.concat_ws("_", F.lit("drift"), "measure", "landing_month").alias("check_name"),
        F.col("new_innings").alias("value"),
        F.when(F.col("drifted"), "WARN").otherwise("PASS").alias("status"),
    )
    refresh.log_checks(checks, home, run_ts)
    return found


def refresh_changed_players(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Careers that the landing documents change; updates the stored innings and career tables of those players alone."""
    return incremental.refresh_players(_staged(spark, base_dir), warehouse or sinks.warehouse_dir(spark, base_dir, "players"))


def career_history(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """What each player's career row said after each day of landings; continues from the stored history."""
    return history.update_history(Inputs(spark, base_dir), warehouse or sinks.warehouse_dir(spark, base_dir, "history"))


def full_refresh_run(spark: SparkSession, base_dir: str, run_ts: str | None = None) -> DataFrame:
    """Merge, enrich, build every gold table and log 38 quality checks."""
    return refresh.full_refresh_run(spark, base_dir, run_ts)


def route_daily_run(spark: SparkSession, base_dir: str, run_ts: str | None = None) -> DataFrame:
    """Narrate, route and record one run (narratives, audit log, alerts,
    watchlist); returns the run summary."""
    return refresh.route_daily_run(spark, base_dir, run_ts)


def fall_of_wickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and over at each dismissal of every innings."""
    return profiles.fall_of_wickets(Inputs(spark, base_dir).deliveries)


def bowler_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spells of consecutive overs per bowler and innings, with economy."""
    return bowling.spells(_gold(spark, base_dir).silver)


def chase_pressure_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs needed and required rate after each over of every chase."""
    return profiles.chase_pressure(_gold(spark, base_dir).silver)


def export_gold_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the gold tables and narratives as CSV folders; rows per table."""
    return refresh.export_gold_csv(spark, base_dir)


def stream_ingest_match_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing files as a restartable stream on top of the delivery table."""
    return ingest.stream_ingest_match_files(spark, base_dir)


def stream_batter_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live career batting totals per batter id from a delivery stream."""
    return ingest.stream_batter_running_totals(spark, base_dir)


def stream_live_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batters' innings, recent form and deviation from the live ball feed."""
    return live.stream_live_form(spark, base_dir)
