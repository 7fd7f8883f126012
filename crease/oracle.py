"""Reference SQL (DuckDB dialect) keyed by query name.

Only queries whose whole result plain SQL states are listed; queries that
stamp the run time (checked_at, run_ts, reference_time) or pick values by
approximation are left out.  The texts live beside the code they check.
"""

from __future__ import annotations

from crease.operators import reference_sql as r
from crease.plans import reference_sql as v
from crease.sources import reference_sql as src

# Queries whose results the SQL states exactly, in every row.
ORACLE_SQL: dict[str, str] = {
    "silver_enrich": r.SILVER_ENRICH_SQL,
    "silver_phase_distribution": r.SILVER_PHASE_DISTRIBUTION_SQL,
    "gold_batter_by_match": r.GOLD_BATTER_BY_MATCH_SQL,
    "batter_match_distribution": r.BATTER_MATCH_DISTRIBUTION_SQL,
    "innings_milestones": r.INNINGS_MILESTONES_SQL,
    "recent_form_batter": r.RECENT_FORM_BATTER_SQL,
    "gold_batter_by_phase": r.GOLD_BATTER_BY_PHASE_SQL,
    "gold_matchup": r.GOLD_MATCHUP_SQL,
    "gold_bowler_by_match": r.GOLD_BOWLER_BY_MATCH_SQL,
    "bowler_match_distribution": r.BOWLER_MATCH_DISTRIBUTION_SQL,
    "recent_form_bowler": r.RECENT_FORM_BOWLER_SQL,
    "gold_bowler_by_phase": r.GOLD_BOWLER_BY_PHASE_SQL,
    "narrate_parse_replies": r.NARRATE_PARSE_REPLIES_SQL,
    "anomaly_flag_counts": r.ANOMALY_FLAG_COUNTS_SQL,
    "innings_totals": r.INNINGS_TOTALS_SQL,
    "venue_scoring_profile": r.VENUE_SCORING_PROFILE_SQL,
    "toss_decision_outcome": r.TOSS_DECISION_OUTCOME_SQL,
    "partnership_runs": r.PARTNERSHIP_RUNS_SQL,
    "duplicate_load_report": r.DUPLICATE_LOAD_REPORT_SQL,
    "bronze_table_profile": r.BRONZE_TABLE_PROFILE_SQL,
    "batter_vs_team_split": r.BATTER_VS_TEAM_SPLIT_SQL,
    "bowler_wicket_kinds": r.BOWLER_WICKET_KINDS_SQL,
    "bowler_opponent_by_match": r.BOWLER_OPPONENT_BY_MATCH_SQL,
    "registry_coverage": r.REGISTRY_COVERAGE_SQL,
    "action_decision_distribution": r.ACTION_DECISION_DISTRIBUTION_SQL,
    "action_history_by_player": r.ACTION_HISTORY_BY_PLAYER_SQL,
    "action_log_latest_run": r.ACTION_LOG_LATEST_RUN_SQL,
    "dash_recent_alerts": r.DASH_RECENT_ALERTS_SQL,
    "fall_of_wickets": r.FALL_OF_WICKETS_SQL,
    "chase_pressure_curve": r.CHASE_PRESSURE_CURVE_SQL,
    "ingest_quarantine": src.INGEST_QUARANTINE_SQL,
    "dash_batter_kpis": v.DASH_BATTER_KPIS_SQL,
    "dash_bowler_kpis": v.DASH_BOWLER_KPIS_SQL,
    "leader_top_wicket_takers": v.LEADER_TOP_WICKET_TAKERS_SQL,
    "dash_bowler_table_top50": v.DASH_BOWLER_TABLE_TOP50_SQL,
    "serve_player_list_batters": v.SERVE_PLAYER_LIST_BATTERS_SQL,
    "serve_player_list_bowlers": v.SERVE_PLAYER_LIST_BOWLERS_SQL,
    "serve_batter_milestones": v.SERVE_BATTER_MILESTONES_SQL,
    "serve_batter_role": v.SERVE_BATTER_ROLE_SQL,
    "batting_position_running": v.BATTING_POSITION_RUNNING_SQL,
    "gold_registry_enrich": v.GOLD_REGISTRY_ENRICH_SQL,
    "bowler_spells": v.BOWLER_SPELLS_SQL,
}

# Queries that average two-decimal rates and round the mean: a mean that lands
# on an exact tie is decided by the engine's floating-point summation order,
# so a few rows can differ in the last digit.  The tests allow such rows.
TIE_PRONE_SQL: dict[str, str] = {
    "form_rolling_batter": r.FORM_ROLLING_BATTER_SQL,
    "form_rolling_bowler": r.FORM_ROLLING_BOWLER_SQL,
    "gold_batter_career": r.GOLD_BATTER_CAREER_SQL,
    "gold_bowler_career": r.GOLD_BOWLER_CAREER_SQL,
    "gold_phase_momentum": r.GOLD_PHASE_MOMENTUM_SQL,
    "event_season_summary": r.EVENT_SEASON_SUMMARY_SQL,
    "serve_dangermen": v.SERVE_DANGERMEN_SQL,
}

# Queries whose SQL needs the run timestamp variable (tests set it explicitly).
RUN_TS_SQL: dict[str, str] = {
    "gold_anomaly_feed": r.GOLD_ANOMALY_FEED_SQL,
    "anomaly_batter_scores": r.ANOMALY_BATTER_SCORES_SQL,
    "anomaly_bowler_scores": r.ANOMALY_BOWLER_SCORES_SQL,
}
