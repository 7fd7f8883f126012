"""Reference SQL (DuckDB dialect) for the silver, gold, anomaly, profile,
quality and audit queries.

Each constant is a complete query over the input tables (``deliveries``,
``registry``, ``model_replies``, ``agent_actions``) registered as views.  The
texts restate each table's definition independently of the DataFrame code, so
the tests can compare the two.  Both engines round doubles half away from
zero, but they can disagree in the last digit when a ratio lands within a
rounding error of a tie; the tests allow a few such rows.
"""

from __future__ import annotations


def rnd(expr: str, digits: int) -> str:
    """Rounding of a double to ``digits`` decimals."""
    return f"round({expr}, {digits})"


def ratio(num: str, den: str, scale: str | None, digits: int = 2) -> str:
    value = f"({num})::DOUBLE / ({den})" + (f" * {scale}" if scale else "")
    return f"CASE WHEN ({den}) <> 0 THEN {rnd(value, digits)} END"


def avg_or_runs(runs: str, outs: str) -> str:
    return f"CASE WHEN ({outs}) > 0 THEN {rnd(f'({runs})::DOUBLE / ({outs})', 2)} ELSE ({runs})::DOUBLE END"


BRONZE_COLS = """match_id, match_date, season, gender, match_type, venue, city, event_name, team_home, team_away,
  toss_winner, toss_decision, match_winner, outcome_result, is_dl_match, data_missing_flag, innings_number,
  team_batting, is_super_over, over_number, ball_index, batter, batter_id, bowler, bowler_id, non_striker,
  runs_batter, runs_extras, runs_total, extras_wides, extras_noballs, extras_byes, extras_legbyes, is_wicket,
  wicket_kind, player_out"""

# Silver as CTEs; the final CTE is named silver.  Queries that stamp a run
# timestamp read it from the DuckDB variable run_ts (SET VARIABLE run_ts = ...).
SILVER_CTES = f"""
d0 AS (SELECT DISTINCT {BRONZE_COLS} FROM deliveries
       WHERE gender = 'male' AND match_type = 'T20' AND is_super_over = false),
d1 AS (SELECT * REPLACE (CASE WHEN regexp_full_match(match_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                              THEN TRY_CAST(match_date AS DATE) END AS match_date),
         min(over_number * 100000 + ball_index) OVER (PARTITION BY match_id, innings_number, batter) AS _first
       FROM d0),
silver AS (
  SELECT * EXCLUDE (_first),
    CAST(year(match_date) AS INTEGER) AS match_year,
    team_batting = toss_winner AS batting_team_won_toss,
    over_number + 1 AS over_1indexed,
    CASE WHEN over_number <= 5 THEN 'Powerplay' WHEN over_number <= 14 THEN 'Middle' ELSE 'Death' END AS phase,
    CAST(dense_rank() OVER (PARTITION BY match_id, innings_number ORDER BY _first) AS INTEGER) AS batting_position,
    runs_total - coalesce(extras_byes, 0) - coalesce(extras_legbyes, 0) AS runs_for_bowler,
    extras_wides IS NOT NULL AS is_wide,
    extras_noballs IS NOT NULL AS is_noball,
    extras_byes IS NOT NULL AS is_bye,
    extras_legbyes IS NOT NULL AS is_legbye,
    extras_wides IS NULL AND extras_noballs IS NULL AS is_legal,
    runs_batter = 4 AS is_four,
    runs_batter = 6 AS is_six,
    runs_batter IN (4, 6) AS is_boundary,
    runs_batter = 0 AND extras_wides IS NULL AND extras_noballs IS NULL AS is_dot_ball,
    runs_batter > 0 AS is_scoring_shot,
    is_wicket AND NOT (wicket_kind = 'run out') AS is_bowler_wicket
  FROM d1)"""

SILVER_ENRICH_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver"

OWN_OUT = "is_wicket AND player_out = batter"

BATTER_INNINGS_CTES = f"""{SILVER_CTES},
bbm0 AS (
  SELECT batter, batter_id, match_id, match_date, season, innings_number, team_batting, team_home, team_away,
    match_winner, venue,
    CAST(sum(runs_batter) AS BIGINT) AS runs, count(*) AS balls_faced,
    count(*) FILTER (WHERE is_dot_ball) AS dot_balls, count(*) FILTER (WHERE is_boundary) AS boundaries,
    count(*) FILTER (WHERE is_four) AS fours, count(*) FILTER (WHERE is_six) AS sixes,
    CAST(max(CASE WHEN {OWN_OUT} THEN 1 ELSE 0 END) AS INTEGER) AS is_out,
    max(CASE WHEN {OWN_OUT} THEN wicket_kind END) AS dismissal_kind,
    min(batting_position) AS batting_position,
    count(*) FILTER (WHERE {OWN_OUT}) AS dismissal_balls
  FROM silver WHERE is_legal
  GROUP BY batter, batter_id, match_id, match_date, season, innings_number, team_batting, team_home, team_away,
    match_winner, venue),
bbm AS (
  SELECT * EXCLUDE (dismissal_balls),
    {ratio('runs', 'balls_faced', '100')} AS strike_rate,
    {ratio('dot_balls', 'balls_faced', '100')} AS dot_pct,
    {ratio('boundaries', 'balls_faced', '100')} AS boundary_pct,
    CASE WHEN team_batting = team_home THEN team_away ELSE team_home END AS opponent,
    dismissal_balls
  FROM bbm0)"""

GOLD_BATTER_BY_MATCH_SQL = f"WITH {BATTER_INNINGS_CTES} SELECT * EXCLUDE (dismissal_balls) FROM bbm"

BATTER_MATCH_DISTRIBUTION_SQL = f"""WITH {BATTER_INNINGS_CTES}
SELECT batter, batter_id, avg(strike_rate) AS career_avg_sr, stddev_samp(strike_rate) AS career_stddev_sr,
  avg(boundary_pct) AS career_avg_boundary_pct
FROM bbm GROUP BY batter, batter_id"""

INNINGS_MILESTONES_SQL = f"""WITH {BATTER_INNINGS_CTES}
SELECT batter, batter_id, max(runs) AS highest_score, count(*) FILTER (WHERE runs >= 100) AS hundreds,
  count(*) FILTER (WHERE runs BETWEEN 50 AND 99) AS fifties
FROM bbm GROUP BY batter, batter_id"""

FORM_ROLLING_BATTER_CTES = f"""{BATTER_INNINGS_CTES},
roll_bat AS (
  SELECT batter, batter_id, match_id, innings_number, match_date, strike_rate, boundary_pct,
    {rnd('avg(strike_rate) OVER w10', 2)} AS rolling_avg_sr,
    {rnd('avg(boundary_pct) OVER w10', 2)} AS rolling_avg_boundary_pct,
    CAST(count(*) OVER (PARTITION BY batter_id) - row_number() OVER w + 1 AS INTEGER) AS match_rank
  FROM bbm WHERE batter_id IS NOT NULL
  WINDOW w AS (PARTITION BY batter_id ORDER BY match_date ASC NULLS FIRST, match_id, innings_number,
               batter ASC NULLS FIRST, season ASC NULLS FIRST, team_batting ASC NULLS FIRST,
               team_home ASC NULLS FIRST, team_away ASC NULLS FIRST, match_winner ASC NULLS FIRST,
               venue ASC NULLS FIRST),
         w10 AS (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))"""

FORM_ROLLING_BATTER_SQL = f"WITH {FORM_ROLLING_BATTER_CTES} SELECT * FROM roll_bat"

RECENT_BATTER_CTES = f"""{FORM_ROLLING_BATTER_CTES},
recent_bat AS (
  SELECT batter, batter_id, CAST(sum(runs) AS BIGINT) AS recent_runs, CAST(sum(balls_faced) AS BIGINT) AS recent_balls,
    CAST(sum(dot_balls) AS BIGINT) AS recent_dots, CAST(sum(boundaries) AS BIGINT) AS recent_boundaries,
    CAST(sum(is_out) AS BIGINT) AS recent_dismissals, count(*) AS recent_matches,
    avg(strike_rate) AS recent_sr, avg(dot_pct) AS recent_dot_pct,
    {avg_or_runs('sum(runs)', 'sum(is_out)')} AS recent_avg
  FROM (SELECT *, dense_rank() OVER (PARTITION BY batter ORDER BY match_date DESC NULLS LAST) AS _r FROM bbm)
  WHERE _r <= 10
  GROUP BY batter, batter_id)"""

RECENT_FORM_BATTER_SQL = f"WITH {RECENT_BATTER_CTES} SELECT * FROM recent_bat"

BATTER_CAREER_CTES = f"""{RECENT_BATTER_CTES},
car0 AS (
  SELECT batter, batter_id, count(DISTINCT match_id) AS matches,
    count(DISTINCT (match_id, innings_number)) AS innings,
    CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(balls_faced) AS BIGINT) AS balls_faced,
    CAST(sum(dismissal_balls) AS BIGINT) AS dismissals, CAST(sum(dot_balls) AS BIGINT) AS dot_balls,
    CAST(sum(boundaries) AS BIGINT) AS boundaries, CAST(sum(fours) AS BIGINT) AS fours,
    CAST(sum(sixes) AS BIGINT) AS sixes, min(match_date) AS debut_date, max(match_date) AS last_match_date
  FROM bbm GROUP BY batter, batter_id),
dist AS (SELECT batter, batter_id, avg(strike_rate) AS career_avg_sr, stddev_samp(strike_rate) AS career_stddev_sr,
           avg(boundary_pct) AS career_avg_boundary_pct FROM bbm GROUP BY batter, batter_id),
miles AS (SELECT batter, batter_id, max(runs) AS highest_score, count(*) FILTER (WHERE runs >= 100) AS hundreds,
            count(*) FILTER (WHERE runs BETWEEN 50 AND 99) AS fifties FROM bbm GROUP BY batter, batter_id),
car1 AS (
  SELECT c.*, d.career_avg_sr, d.career_stddev_sr, d.career_avg_boundary_pct, r.rolling_avg_sr,
    r.rolling_avg_boundary_pct, m.highest_score, m.hundreds, m.fifties,
    {ratio('c.runs', 'c.balls_faced', '100')} AS strike_rate,
    {avg_or_runs('c.runs', 'c.dismissals')} AS batting_avg,
    {ratio('c.dot_balls', 'c.balls_faced', '100')} AS dot_pct,
    {ratio('c.boundaries', 'c.balls_faced', '100')} AS boundary_pct,
    c.innings - c.dismissals AS not_outs
  FROM car0 c
  LEFT JOIN dist d ON c.batter = d.batter AND c.batter_id = d.batter_id
  LEFT JOIN (SELECT * FROM roll_bat WHERE match_rank = 1) r ON c.batter_id = r.batter_id
  LEFT JOIN miles m ON c.batter = m.batter AND c.batter_id = m.batter_id
  WHERE c.innings >= 10),
car2 AS (
  SELECT *,
    CASE WHEN career_stddev_sr IS NOT NULL AND career_avg_sr > 0
         THEN {rnd('greatest(0.0, 1.0 - career_stddev_sr / career_avg_sr)', 3)} END AS consistency_score,
    {rnd('rolling_avg_sr - career_avg_sr', 2)} AS form_vs_career_delta
  FROM car1),
bat_career AS (
  SELECT car2.batter, car2.batter_id, matches, innings, runs, balls_faced, dismissals, dot_balls, boundaries, fours,
    sixes, debut_date, last_match_date, career_avg_sr, career_stddev_sr, career_avg_boundary_pct, rolling_avg_sr,
    rolling_avg_boundary_pct, highest_score, hundreds, fifties, strike_rate, batting_avg, dot_pct, boundary_pct,
    not_outs, consistency_score,
    CASE WHEN consistency_score >= 0.85 THEN 'Very Consistent' WHEN consistency_score >= 0.70 THEN 'Consistent'
         WHEN consistency_score >= 0.55 THEN 'Moderate' WHEN consistency_score IS NOT NULL THEN 'Boom or Bust'
    END AS consistency_label,
    form_vs_career_delta,
    CASE WHEN form_vs_career_delta > 10 THEN 'Rising ↑' WHEN form_vs_career_delta < -10 THEN 'Declining ↓'
         ELSE 'Stable →' END AS form_trajectory,
    CASE WHEN strike_rate IS NULL OR batting_avg IS NULL THEN 0.0
         ELSE {rnd('least(99.0, strike_rate / 150 * 35 + batting_avg / 35 * 30 + boundary_pct / 40 * 20 + (1 - dot_pct / 40) * 15)', 1)}
    END AS impact_score,
    reg.unique_name, reg.key_cricinfo, reg.key_cricketarchive, reg.cricinfo_url
  FROM car2 LEFT JOIN registry reg ON car2.batter_id = reg.player_id)"""

GOLD_BATTER_CAREER_SQL = f"WITH {BATTER_CAREER_CTES} SELECT * FROM bat_career"

LEGAL_GROUP_CTES = SILVER_CTES

GOLD_BATTER_BY_PHASE_SQL = f"""WITH {SILVER_CTES},
p AS (
  SELECT batter, batter_id, phase, count(DISTINCT match_id) AS matches, CAST(sum(runs_batter) AS BIGINT) AS runs,
    count(*) AS balls_faced, count(*) FILTER (WHERE is_wicket) AS dismissals,
    count(*) FILTER (WHERE is_dot_ball) AS dot_balls, count(*) FILTER (WHERE is_boundary) AS boundaries,
    count(*) FILTER (WHERE is_four) AS fours, count(*) FILTER (WHERE is_six) AS sixes
  FROM silver WHERE is_legal GROUP BY batter, batter_id, phase HAVING count(*) >= 30)
SELECT *, {ratio('runs', 'balls_faced', '100')} AS strike_rate, {avg_or_runs('runs', 'dismissals')} AS batting_avg,
  {ratio('dot_balls', 'balls_faced', '100')} AS dot_pct, {ratio('boundaries', 'balls_faced', '100')} AS boundary_pct
FROM p"""

GOLD_PHASE_MOMENTUM_SQL = f"""WITH {SILVER_CTES},
p AS (
  SELECT batter, batter_id, phase, season, count(DISTINCT match_id) AS matches,
    CAST(sum(runs_batter) AS BIGINT) AS runs, count(*) AS balls_faced,
    count(*) FILTER (WHERE is_boundary) AS boundaries, count(*) FILTER (WHERE is_six) AS sixes,
    count(*) FILTER (WHERE is_dot_ball) AS dot_balls
  FROM silver WHERE is_legal GROUP BY batter, batter_id, phase, season HAVING count(*) >= 12),
q AS (SELECT *, {ratio('runs', 'balls_faced', '100')} AS strike_rate,
        {ratio('boundaries', 'balls_faced', '100')} AS boundary_pct, {ratio('dot_balls', 'balls_faced', '100')} AS dot_pct
      FROM p)
SELECT *, CASE WHEN batter_id IS NOT NULL THEN {rnd('avg(strike_rate) OVER (PARTITION BY batter_id, phase ORDER BY season, batter ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)', 2)} END AS rolling_3season_sr
FROM q"""

GOLD_MATCHUP_SQL = f"""WITH {SILVER_CTES},
p AS (
  SELECT batter, batter_id, bowler, bowler_id, count(*) AS balls, CAST(sum(runs_batter) AS BIGINT) AS runs,
    count(*) FILTER (WHERE is_bowler_wicket) AS dismissals, count(*) FILTER (WHERE is_dot_ball) AS dot_balls,
    count(*) FILTER (WHERE is_boundary) AS boundaries, count(*) FILTER (WHERE is_six) AS sixes,
    count(DISTINCT match_id) AS matches_faced
  FROM silver WHERE is_legal GROUP BY batter, batter_id, bowler, bowler_id HAVING count(*) >= 6)
SELECT *, {ratio('runs', 'balls', '100')} AS strike_rate, {avg_or_runs('runs', 'dismissals')} AS batting_avg,
  {ratio('dot_balls', 'balls', '100')} AS dot_pct, {ratio('boundaries', 'balls', '100')} AS boundary_pct,
  {ratio('dismissals', 'balls', None, 4)} AS dismissal_rate
FROM p"""

BOWLER_INNINGS_CTES = f"""{SILVER_CTES},
wbm0 AS (
  SELECT bowler, bowler_id, match_id, match_date, season, innings_number, team_home, team_away, venue,
    count(*) FILTER (WHERE is_legal) AS balls_bowled, CAST(sum(runs_for_bowler) AS BIGINT) AS runs_conceded,
    count(*) FILTER (WHERE is_bowler_wicket) AS wickets, count(*) FILTER (WHERE is_dot_ball) AS dot_balls,
    count(*) FILTER (WHERE is_boundary) AS boundaries_conceded, count(*) FILTER (WHERE is_wide) AS wides,
    count(*) FILTER (WHERE is_noball) AS noballs
  FROM silver
  GROUP BY bowler, bowler_id, match_id, match_date, season, innings_number, team_home, team_away, venue),
wbm AS (SELECT *, {rnd('balls_bowled / 6.0', 1)} AS overs, {ratio('runs_conceded', 'balls_bowled', '6')} AS economy,
          {ratio('dot_balls', 'balls_bowled', '100')} AS dot_pct FROM wbm0),
roll_bowl AS (
  SELECT bowler, bowler_id, match_id, innings_number, match_date, economy,
    {rnd('avg(economy) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)', 2)} AS rolling_avg_economy,
    CAST(count(*) OVER (PARTITION BY bowler_id) - row_number() OVER w + 1 AS INTEGER) AS match_rank
  FROM wbm WHERE bowler_id IS NOT NULL
  WINDOW w AS (PARTITION BY bowler_id ORDER BY match_date ASC NULLS FIRST, match_id, innings_number,
               bowler ASC NULLS FIRST, season ASC NULLS FIRST, team_home ASC NULLS FIRST,
               team_away ASC NULLS FIRST, venue ASC NULLS FIRST)),
recent_bowl AS (
  SELECT bowler, bowler_id, count(*) AS recent_matches, avg(economy) AS recent_economy,
    avg(dot_pct) AS recent_dot_pct, CAST(sum(wickets) AS BIGINT) AS recent_wickets
  FROM (SELECT *, dense_rank() OVER (PARTITION BY bowler ORDER BY match_date DESC NULLS LAST) AS _r FROM wbm)
  WHERE _r <= 10 GROUP BY bowler, bowler_id)"""

GOLD_BOWLER_BY_MATCH_SQL = f"WITH {BOWLER_INNINGS_CTES} SELECT * FROM wbm"
FORM_ROLLING_BOWLER_SQL = f"WITH {BOWLER_INNINGS_CTES} SELECT * FROM roll_bowl"
RECENT_FORM_BOWLER_SQL = f"WITH {BOWLER_INNINGS_CTES} SELECT * FROM recent_bowl"
BOWLER_MATCH_DISTRIBUTION_SQL = f"""WITH {BOWLER_INNINGS_CTES}
SELECT bowler, bowler_id, avg(economy) AS career_avg_economy, stddev_samp(economy) AS career_stddev_economy
FROM wbm GROUP BY bowler, bowler_id"""

BOWLER_CAREER_CTES = f"""{BOWLER_INNINGS_CTES},
bc0 AS (
  SELECT bowler, bowler_id, count(DISTINCT match_id) AS matches,
    count(DISTINCT (match_id, innings_number)) AS innings_bowled,
    CAST(sum(balls_bowled) AS BIGINT) AS balls_bowled, CAST(sum(runs_conceded) AS BIGINT) AS runs_conceded,
    CAST(sum(wickets) AS BIGINT) AS wickets, CAST(sum(dot_balls) AS BIGINT) AS dot_balls,
    CAST(sum(boundaries_conceded) AS BIGINT) AS boundaries_conceded, CAST(sum(wides) AS BIGINT) AS wides,
    CAST(sum(noballs) AS BIGINT) AS noballs, min(match_date) AS debut_date, max(match_date) AS last_match_date
  FROM wbm GROUP BY bowler, bowler_id HAVING sum(balls_bowled) >= 60),
bdist AS (SELECT bowler, bowler_id, avg(economy) AS career_avg_economy, stddev_samp(economy) AS career_stddev_economy
          FROM wbm GROUP BY bowler, bowler_id),
bc1 AS (
  SELECT c.*, d.career_avg_economy, d.career_stddev_economy, r.rolling_avg_economy,
    {rnd('c.balls_bowled / 6.0', 1)} AS overs_bowled,
    {ratio('c.runs_conceded', 'c.balls_bowled', '6')} AS economy,
    CASE WHEN c.wickets > 0 THEN {rnd('c.runs_conceded::DOUBLE / c.wickets', 2)} END AS bowling_avg,
    CASE WHEN c.wickets > 0 THEN {rnd('c.balls_bowled::DOUBLE / c.wickets', 2)} END AS bowling_sr,
    {ratio('c.dot_balls', 'c.balls_bowled', '100')} AS dot_pct,
    {ratio('c.boundaries_conceded', 'c.balls_bowled', '100')} AS boundary_pct_conceded,
    {rnd('r.rolling_avg_economy - d.career_avg_economy', 2)} AS economy_vs_career_delta
  FROM bc0 c
  LEFT JOIN bdist d ON c.bowler = d.bowler AND c.bowler_id = d.bowler_id
  LEFT JOIN (SELECT * FROM roll_bowl WHERE match_rank = 1) r ON c.bowler_id = r.bowler_id),
bowl_career AS (
  SELECT bc1.*,
    CASE WHEN economy_vs_career_delta < -0.5 THEN 'Improving ↑' WHEN economy_vs_career_delta > 0.5 THEN 'Declining ↓'
         ELSE 'Stable →' END AS form_trajectory,
    CASE WHEN economy IS NULL OR overs_bowled = 0 OR overs_bowled IS NULL THEN 0.0
         ELSE {rnd('least(99.0, greatest(0.0, (1 - economy / 9) * 35 + wickets / overs_bowled * 30 + dot_pct / 50 * 20 + (1 - boundary_pct_conceded / 20) * 15))', 1)}
    END AS impact_score,
    reg.unique_name, reg.key_cricinfo, reg.key_cricketarchive, reg.cricinfo_url
  FROM bc1 LEFT JOIN registry reg ON bc1.bowler_id = reg.player_id)"""

GOLD_BOWLER_CAREER_SQL = f"WITH {BOWLER_CAREER_CTES} SELECT * FROM bowl_career"

GOLD_BOWLER_BY_PHASE_SQL = f"""WITH {SILVER_CTES},
p AS (
  SELECT bowler, bowler_id, phase, count(DISTINCT match_id) AS matches,
    count(*) FILTER (WHERE is_legal) AS balls_bowled, CAST(sum(runs_for_bowler) AS BIGINT) AS runs_conceded,
    count(*) FILTER (WHERE is_bowler_wicket) AS wickets, count(*) FILTER (WHERE is_dot_ball) AS dot_balls,
    count(*) FILTER (WHERE is_boundary) AS boundaries_conceded
  FROM silver GROUP BY bowler, bowler_id, phase HAVING count(*) FILTER (WHERE is_legal) >= 30)
SELECT *, {ratio('runs_conceded', 'balls_bowled', '6')} AS economy,
  CASE WHEN wickets > 0 THEN {rnd('balls_bowled::DOUBLE / wickets', 2)} END AS bowling_sr,
  {ratio('dot_balls', 'balls_bowled', '100')} AS dot_pct,
  {ratio('boundaries_conceded', 'balls_bowled', '100')} AS boundary_pct_conceded
FROM p"""


def _feed_tail(alias: str) -> str:
    return f"""{alias}.*,
    abs(sr_zscore) >= 1.5 OR abs(dot_delta) >= 10 AS anomaly_flag,
    CASE WHEN abs(sr_zscore) >= 3.0 THEN 'HIGH' WHEN abs(sr_zscore) >= 2.0 THEN 'MEDIUM'
         WHEN abs(sr_zscore) >= 1.5 THEN 'LOW' ELSE 'NORMAL' END AS severity"""


ANOMALY_CTES = f"""{BATTER_CAREER_CTES},
{BOWLER_CAREER_CTES.split(SILVER_CTES, 1)[1].lstrip(",")},
bs0 AS (
  SELECT r.batter AS player, r.batter_id AS player_id, 'batter' AS entity_type, c.matches AS career_matches,
    r.recent_matches, c.career_avg_sr AS career_metric, r.recent_sr AS recent_metric,
    {rnd('r.recent_sr - c.career_avg_sr', 1)} AS sr_delta, c.career_stddev_sr AS _sd,
    c.dot_pct AS career_dot_pct, r.recent_dot_pct, {rnd('r.recent_dot_pct - c.dot_pct', 1)} AS dot_delta,
    c.consistency_score, c.consistency_label
  FROM recent_bat r JOIN bat_career c ON r.batter = c.batter AND r.batter_id = c.batter_id),
bs1 AS (SELECT * EXCLUDE (_sd),
          {rnd('CASE WHEN _sd > 1.0 THEN sr_delta / _sd WHEN career_metric > 0 THEN sr_delta / (0.20 * career_metric) ELSE 0.0 END', 2)} AS sr_zscore
        FROM bs0),
bat_scores AS (
  SELECT player, player_id, entity_type, career_matches, recent_matches, career_metric, recent_metric, sr_delta,
    sr_zscore, career_dot_pct, recent_dot_pct, dot_delta, consistency_score, consistency_label,
    abs(sr_zscore) >= 1.5 OR abs(dot_delta) >= 10 AS anomaly_flag,
    CASE WHEN sr_zscore >= 1.5 THEN 'SR_SPIKE' WHEN sr_zscore <= -1.5 THEN 'SR_DROP'
         WHEN dot_delta >= 10 THEN 'DOT_SPIKE' WHEN dot_delta <= -10 THEN 'DOT_DROP' ELSE 'NORMAL' END AS anomaly_type,
    CASE WHEN abs(sr_zscore) >= 3.0 THEN 'HIGH' WHEN abs(sr_zscore) >= 2.0 THEN 'MEDIUM'
         WHEN abs(sr_zscore) >= 1.5 THEN 'LOW' ELSE 'NORMAL' END AS severity,
    getvariable('run_ts') AS checked_at
  FROM bs1),
ws0 AS (
  SELECT r.bowler AS player, r.bowler_id AS player_id, 'bowler' AS entity_type, c.matches AS career_matches,
    r.recent_matches, c.career_avg_economy AS career_metric, r.recent_economy AS recent_metric,
    {rnd('r.recent_economy - c.career_avg_economy', 2)} AS sr_delta, c.career_stddev_economy AS _sd,
    c.dot_pct AS career_dot_pct, r.recent_dot_pct, {rnd('r.recent_dot_pct - c.dot_pct', 1)} AS dot_delta
  FROM recent_bowl r JOIN bowl_career c ON r.bowler = c.bowler AND r.bowler_id = c.bowler_id),
ws1 AS (SELECT * EXCLUDE (_sd),
          {rnd('CASE WHEN _sd > 0.1 THEN sr_delta / _sd WHEN career_metric > 0 THEN sr_delta / (0.15 * career_metric) ELSE 0.0 END', 2)} AS sr_zscore
        FROM ws0),
bowl_scores AS (
  SELECT player, player_id, entity_type, career_matches, recent_matches, career_metric, recent_metric, sr_delta,
    sr_zscore, career_dot_pct, recent_dot_pct, dot_delta, NULL::DOUBLE AS consistency_score,
    NULL::VARCHAR AS consistency_label,
    abs(sr_zscore) >= 1.5 OR abs(dot_delta) >= 10 AS anomaly_flag,
    CASE WHEN sr_zscore >= 1.5 THEN 'ECONOMY_SPIKE' WHEN sr_zscore <= -1.5 THEN 'ECONOMY_DROP'
         WHEN dot_delta <= -10 THEN 'DOT_DROP' WHEN dot_delta >= 10 THEN 'DOT_SPIKE' ELSE 'NORMAL' END AS anomaly_type,
    CASE WHEN abs(sr_zscore) >= 3.0 THEN 'HIGH' WHEN abs(sr_zscore) >= 2.0 THEN 'MEDIUM'
         WHEN abs(sr_zscore) >= 1.5 THEN 'LOW' ELSE 'NORMAL' END AS severity,
    getvariable('run_ts') AS checked_at
  FROM ws1),
feed AS (SELECT * FROM bat_scores UNION ALL SELECT * FROM bowl_scores)"""

GOLD_ANOMALY_FEED_SQL = f"WITH {ANOMALY_CTES} SELECT * FROM feed"
ANOMALY_BATTER_SCORES_SQL = f"WITH {ANOMALY_CTES} SELECT * FROM bat_scores"
ANOMALY_BOWLER_SCORES_SQL = f"WITH {ANOMALY_CTES} SELECT * FROM bowl_scores"

NARRATIVES_CTES = f"""{ANOMALY_CTES},
latest AS (
  SELECT player_id, entity_type, arg_max(model, (requested_at, reply_id)) AS model_used,
    arg_max(reply, (requested_at, reply_id)) AS reply
  FROM model_replies GROUP BY player_id, entity_type),
narr AS (
  SELECT f.player, f.player_id, f.entity_type, f.anomaly_type, f.severity, f.career_metric, f.recent_metric,
    f.sr_delta, f.sr_zscore, f.recent_matches, f.career_matches,
    CASE WHEN l.reply IS NOT NULL THEN coalesce(regexp_extract(l.reply, '(?s)INSIGHT:\\s*(.*?)\\s*RECOMMENDED ACTION:', 1), '') END AS ai_narrative,
    CASE WHEN l.reply IS NOT NULL THEN coalesce(regexp_extract(l.reply, '(?s)RECOMMENDED ACTION:\\s*(.*)', 1), '') END AS recommended_action,
    l.model_used
  FROM feed f LEFT JOIN latest l ON f.player_id = l.player_id AND f.entity_type = l.entity_type
  WHERE f.anomaly_flag)"""

NARRATE_PARSE_REPLIES_SQL = f"WITH {NARRATIVES_CTES} SELECT * FROM narr"

ANOMALY_FLAG_COUNTS_SQL = f"""WITH {ANOMALY_CTES}
SELECT count(*) AS total_flagged, count(*) FILTER (WHERE entity_type = 'batter') AS batters,
  count(*) FILTER (WHERE entity_type = 'bowler') AS bowlers, count(*) FILTER (WHERE severity = 'HIGH') AS high,
  count(*) FILTER (WHERE severity = 'MEDIUM') AS medium, count(*) FILTER (WHERE severity = 'LOW') AS low
FROM feed WHERE anomaly_flag"""

# ------------------------------------------------------------------ profiles

INNINGS_TOTALS_SQL = f"""
SELECT match_id, innings_number, min(team_batting) AS team_batting, CAST(sum(runs_total) AS BIGINT) AS runs,
  CAST(sum(runs_extras) AS BIGINT) AS extras, count(*) FILTER (WHERE is_wicket) AS wickets,
  count(*) FILTER (WHERE extras_wides IS NULL AND extras_noballs IS NULL) AS legal_balls,
  CAST(count(*) FILTER (WHERE extras_wides IS NULL AND extras_noballs IS NULL) // 6 AS VARCHAR) || '.' ||
  CAST(count(*) FILTER (WHERE extras_wides IS NULL AND extras_noballs IS NULL) % 6 AS VARCHAR) AS overs
FROM (SELECT DISTINCT {BRONZE_COLS} FROM deliveries)
GROUP BY match_id, innings_number"""

VENUE_SCORING_PROFILE_SQL = f"""WITH {SILVER_CTES}
SELECT venue, phase, count(DISTINCT match_id) AS matches, count(*) FILTER (WHERE is_legal) AS legal_balls,
  CAST(sum(runs_total) AS BIGINT) AS runs, count(*) FILTER (WHERE is_wicket) AS wickets,
  count(*) FILTER (WHERE is_boundary) AS boundaries,
  {ratio('sum(runs_total)', 'count(*) FILTER (WHERE is_legal)', '6')} AS run_rate,
  {ratio('count(*) FILTER (WHERE is_boundary)', 'count(*) FILTER (WHERE is_legal)', '100')} AS boundary_pct
FROM silver GROUP BY venue, phase"""

EVENT_SEASON_SUMMARY_SQL = f"""WITH {SILVER_CTES}
SELECT event_name, season, count(DISTINCT match_id) AS matches, count(*) AS deliveries,
  count(*) FILTER (WHERE is_legal) AS legal_balls, CAST(sum(runs_total) AS BIGINT) AS runs,
  count(*) FILTER (WHERE is_wicket) AS wickets, count(*) FILTER (WHERE is_six) AS sixes,
  {ratio('sum(runs_total)', 'count(*) FILTER (WHERE is_legal)', '6')} AS run_rate
FROM silver GROUP BY event_name, season"""

TOSS_DECISION_OUTCOME_SQL = f"""WITH {SILVER_CTES},
m AS (SELECT DISTINCT ON (match_id, toss_decision) match_id, toss_winner, toss_decision, match_winner FROM silver
      WHERE toss_winner IS NOT NULL AND toss_decision IS NOT NULL AND match_winner IS NOT NULL
      ORDER BY match_id, toss_decision, toss_winner, match_winner)
SELECT toss_decision, count(*) AS matches, count(*) FILTER (WHERE match_winner = toss_winner) AS toss_winner_won,
  {ratio('count(*) FILTER (WHERE match_winner = toss_winner)', 'count(*)', '100')} AS win_pct
FROM m GROUP BY toss_decision"""

PARTNERSHIP_RUNS_SQL = f"""WITH {SILVER_CTES},
k AS (SELECT *, least(batter, non_striker) AS player_a, greatest(batter, non_striker) AS player_b
      FROM silver WHERE batter IS NOT NULL AND non_striker IS NOT NULL)
SELECT match_id, innings_number, player_a, player_b, CAST(sum(runs_total) AS BIGINT) AS runs,
  count(*) FILTER (WHERE is_legal) AS legal_balls,
  coalesce(bool_or(is_wicket AND player_out IN (player_a, player_b)), false) AS ended_by_wicket
FROM k GROUP BY match_id, innings_number, player_a, player_b"""

DUPLICATE_LOAD_REPORT_SQL = f"""
WITH r AS (SELECT {BRONZE_COLS}, count(*) AS copies FROM deliveries GROUP BY ALL)
SELECT match_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
  CAST(sum(copies) AS BIGINT) - count(*) AS repeated_rows
FROM r GROUP BY match_id HAVING max(copies) > 1"""

BRONZE_TABLE_PROFILE_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT match_id) AS distinct_matches, count(DISTINCT batter) AS distinct_batters,
  count(DISTINCT bowler) AS distinct_bowlers, count(DISTINCT season) AS distinct_seasons,
  min(CASE WHEN regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(match_date AS DATE) END) AS min_match_date,
  max(CASE WHEN regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(match_date AS DATE) END) AS max_match_date
FROM deliveries"""

BATTER_VS_TEAM_SPLIT_SQL = f"""WITH {BATTER_INNINGS_CTES}
SELECT batter, batter_id, opponent, count(*) AS innings, CAST(sum(runs) AS BIGINT) AS runs,
  CAST(sum(balls_faced) AS BIGINT) AS balls_faced, CAST(sum(is_out) AS BIGINT) AS dismissals,
  {ratio('sum(runs)', 'sum(balls_faced)', '100')} AS strike_rate, {avg_or_runs('sum(runs)', 'sum(is_out)')} AS batting_avg
FROM bbm GROUP BY batter, batter_id, opponent"""

BOWLER_WICKET_KINDS_SQL = f"""WITH {SILVER_CTES}
SELECT bowler, bowler_id, wicket_kind, count(*) AS wickets, NOT (wicket_kind = 'run out') AS credited
FROM silver WHERE is_wicket GROUP BY bowler, bowler_id, wicket_kind"""

BOWLER_OPPONENT_BY_MATCH_SQL = f"""WITH {SILVER_CTES}
SELECT bowler, bowler_id, match_id, innings_number, min(team_batting) AS opponent,
  coalesce(min(team_away), min(team_home), '') AS reference_opponent, count(*) FILTER (WHERE is_legal) AS balls_bowled
FROM silver GROUP BY bowler, bowler_id, match_id, innings_number"""

SILVER_PHASE_DISTRIBUTION_SQL = f"""WITH {SILVER_CTES}
SELECT phase, count(*) AS deliveries, count(*) FILTER (WHERE is_wicket) AS wickets,
  count(*) FILTER (WHERE is_boundary) AS boundaries, count(*) FILTER (WHERE is_dot_ball) AS dot_balls,
  {rnd('avg(runs_batter)', 3)} AS avg_runs_per_ball
FROM silver GROUP BY phase"""

REGISTRY_COVERAGE_SQL = f"""WITH {SILVER_CTES},
b AS (SELECT batter AS p, batter_id AS pid FROM silver), w AS (SELECT bowler AS p, bowler_id AS pid FROM silver)
SELECT 'batter' AS role, count(DISTINCT p) AS players, count(DISTINCT p) FILTER (WHERE pid IS NULL) AS null_id_players,
  count(*) FILTER (WHERE pid IS NULL) AS null_id_balls,
  count(DISTINCT pid) FILTER (WHERE pid IS NOT NULL AND pid NOT IN (SELECT player_id FROM registry)) AS unregistered_ids
FROM b
UNION ALL
SELECT 'bowler', count(DISTINCT p), count(DISTINCT p) FILTER (WHERE pid IS NULL), count(*) FILTER (WHERE pid IS NULL),
  count(DISTINCT pid) FILTER (WHERE pid IS NOT NULL AND pid NOT IN (SELECT player_id FROM registry))
FROM w"""

# ------------------------------------------------------------------ audit log

ACTION_DECISION_DISTRIBUTION_SQL = """
SELECT run_ts, action_taken, entity_type, count(*) AS decisions
FROM (SELECT DISTINCT * FROM agent_actions) GROUP BY run_ts, action_taken, entity_type"""

ACTION_HISTORY_BY_PLAYER_SQL = """
WITH a AS (SELECT DISTINCT * FROM agent_actions),
g AS (SELECT player_id, entity_type, count(DISTINCT run_ts) AS runs,
        count(*) FILTER (WHERE action_taken = 'ALERT') AS alerts,
        count(*) FILTER (WHERE action_taken = 'WATCHLIST') AS watchlists,
        count(*) FILTER (WHERE action_taken = 'LOG') AS logs,
        min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts
      FROM a GROUP BY player_id, entity_type),
l AS (SELECT a.player_id, a.entity_type, min(a.player) AS player,
        arg_max(a.action_taken, CASE a.action_taken WHEN 'ALERT' THEN 3 WHEN 'WATCHLIST' THEN 2 WHEN 'LOG' THEN 1 ELSE 0 END) AS last_action
      FROM a JOIN g ON a.player_id = g.player_id AND a.entity_type = g.entity_type AND a.run_ts = g.last_run_ts
      GROUP BY a.player_id, a.entity_type)
SELECT g.player_id, g.entity_type, l.player, g.runs, g.alerts, g.watchlists, g.logs, g.first_run_ts, g.last_run_ts,
  l.last_action
FROM g JOIN l ON g.player_id = l.player_id AND g.entity_type = l.entity_type"""

ACTION_LOG_LATEST_RUN_SQL = """
WITH a AS (SELECT DISTINCT * FROM agent_actions)
SELECT CAST(row_number() OVER (ORDER BY abs(sr_zscore) DESC NULLS LAST, player, player_id, entity_type, anomaly_type,
         action_reason, run_ts, severity, sr_zscore, action_taken, ai_narrative, recommended_action) AS INTEGER) AS rank,
  player, player_id, entity_type, anomaly_type, severity, sr_zscore, action_taken, action_reason, recommended_action
FROM a WHERE run_ts = (SELECT max(run_ts) FROM a)"""

DASH_RECENT_ALERTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM agent_actions WHERE action_taken = 'ALERT')
SELECT CAST(row_number() OVER (ORDER BY run_ts DESC, abs(sr_zscore) DESC NULLS LAST, player, player_id, entity_type,
         anomaly_type, severity, sr_zscore, action_taken, action_reason, ai_narrative, recommended_action) AS INTEGER) AS rank,
  player, anomaly_type, round(sr_zscore, 2) AS z_score, recommended_action, run_ts AS alert_time
FROM a ORDER BY rank LIMIT 20"""

_BALL_TIES = ", ".join(
    f"{c} NULLS FIRST" for c in BRONZE_COLS.replace("\n", " ").split(", ")
    if c.strip() not in ("match_id", "innings_number", "over_number", "ball_index")
)

FALL_OF_WICKETS_SQL = f"""
WITH d AS (SELECT DISTINCT {BRONZE_COLS} FROM deliveries),
r AS (
  SELECT match_id, innings_number, team_batting, is_wicket, player_out, wicket_kind,
    sum(runs_total) OVER w AS score,
    count(*) FILTER (WHERE extras_wides IS NULL AND extras_noballs IS NULL) OVER w AS legal,
    count(*) FILTER (WHERE is_wicket) OVER w AS wicket_number
  FROM d
  WINDOW w AS (PARTITION BY match_id, innings_number ORDER BY over_number, ball_index, {_BALL_TIES}
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT match_id, innings_number, team_batting, CAST(wicket_number AS INTEGER) AS wicket_number,
  CAST(score AS BIGINT) AS score, CAST(legal // 6 AS VARCHAR) || '.' || CAST(legal % 6 AS VARCHAR) AS overs,
  player_out, wicket_kind
FROM r WHERE is_wicket"""

CHASE_PRESSURE_CURVE_SQL = f"""WITH {SILVER_CTES},
o AS (SELECT match_id, innings_number, over_number, sum(runs_total) AS r, count(*) FILTER (WHERE is_wicket) AS w,
        count(*) FILTER (WHERE is_legal) AS l
      FROM silver WHERE innings_number IN (0, 1) GROUP BY match_id, innings_number, over_number),
d AS (SELECT match_id, bool_or(is_dl_match) AS revised FROM silver WHERE innings_number IN (0, 1) GROUP BY match_id),
f AS (SELECT match_id, CASE WHEN NOT revised THEN sum(r) + 1 END AS target
      FROM o JOIN d USING (match_id) WHERE innings_number = 0 GROUP BY match_id, revised),
c AS (SELECT match_id, over_number,
        sum(r) OVER (PARTITION BY match_id ORDER BY over_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS runs,
        sum(w) OVER (PARTITION BY match_id ORDER BY over_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wickets,
        sum(l) OVER (PARTITION BY match_id ORDER BY over_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS legal_balls,
        sum(r) OVER (PARTITION BY match_id) AS final
      FROM o WHERE innings_number = 1)
SELECT c.match_id, CAST(over_number AS INTEGER) AS over_number, CAST(runs AS BIGINT) AS runs, CAST(wickets AS BIGINT) AS wickets,
  CAST(legal_balls AS BIGINT) AS legal_balls, CAST(target AS BIGINT) AS target,
  CAST(CASE WHEN target IS NOT NULL THEN greatest(target - runs, 0) END AS BIGINT) AS runs_needed,
  CAST(CASE WHEN target IS NOT NULL THEN 120 - legal_balls END AS BIGINT) AS balls_left,
  CASE WHEN target - runs > 0 AND 120 - legal_balls > 0 THEN round((target - runs)::DOUBLE / (120 - legal_balls) * 6, 2) END AS required_rate,
  final >= target AS chase_reached_target
FROM c JOIN f ON c.match_id = f.match_id"""
