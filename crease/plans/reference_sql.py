"""Reference SQL (DuckDB dialect) for dashboard, leaderboard and player-page
queries, built on the career and phase tables restated in
:mod:`crease.operators.reference_sql`."""

from __future__ import annotations

from crease.operators import reference_sql as r

_BAT = r.BATTER_CAREER_CTES
_BOWL = r.BOWLER_CAREER_CTES

DASH_BATTER_KPIS_SQL = f"""WITH {_BAT}
SELECT count(DISTINCT batter_id) AS total_batters, CAST(sum(matches) AS BIGINT) AS total_match_appearances,
  round(avg(strike_rate), 1) AS avg_strike_rate, round(avg(batting_avg), 1) AS avg_batting_avg
FROM bat_career"""

DASH_BOWLER_KPIS_SQL = f"""WITH {_BOWL}
SELECT count(DISTINCT bowler_id) AS total_bowlers, CAST(sum(wickets) AS BIGINT) AS total_wickets,
  round(avg(economy), 2) AS avg_economy, round(avg(bowling_avg), 1) AS avg_bowling_avg
FROM bowl_career"""

LEADER_TOP_WICKET_TAKERS_SQL = f"""WITH {_BOWL}
SELECT CAST(row_number() OVER (ORDER BY wickets DESC NULLS LAST, bowler NULLS LAST, bowler_id NULLS LAST) AS INTEGER) AS rank,
  bowler, bowler_id, wickets, round(economy, 2) AS economy
FROM bowl_career ORDER BY rank LIMIT 10"""

DASH_BOWLER_TABLE_TOP50_SQL = f"""WITH {_BOWL}
SELECT CAST(row_number() OVER (ORDER BY wickets DESC NULLS LAST, bowler NULLS LAST, bowler_id NULLS LAST) AS INTEGER) AS rank,
  bowler, bowler_id, matches, wickets, round(economy, 2) AS economy, round(bowling_avg, 1) AS bowling_avg,
  round(bowling_sr, 1) AS bowling_sr, round(dot_pct, 1) AS dot_ball_pct
FROM bowl_career ORDER BY rank LIMIT 50"""

SERVE_PLAYER_LIST_BATTERS_SQL = f"""WITH {_BAT}
SELECT CAST(row_number() OVER (ORDER BY matches DESC NULLS LAST, batter NULLS LAST, batter_id NULLS LAST) AS INTEGER) AS rank,
  batter AS name
FROM bat_career ORDER BY rank LIMIT 500"""

SERVE_PLAYER_LIST_BOWLERS_SQL = f"""WITH {_BOWL}
SELECT CAST(row_number() OVER (ORDER BY matches DESC NULLS LAST, bowler NULLS LAST, bowler_id NULLS LAST) AS INTEGER) AS rank,
  bowler AS name
FROM bowl_career ORDER BY rank LIMIT 500"""

SERVE_BATTER_MILESTONES_SQL = f"""WITH {r.BATTER_INNINGS_CTES}
SELECT batter, max(runs) AS highest_score, count(*) FILTER (WHERE runs >= 100) AS hundreds,
  count(*) FILTER (WHERE runs >= 50 AND runs < 100) AS fifties, CAST(sum(fours) AS BIGINT) AS fours,
  CAST(sum(sixes) AS BIGINT) AS sixes
FROM bbm WHERE batter IS NOT NULL GROUP BY batter"""

SERVE_BATTER_ROLE_SQL = f"""WITH {r.BATTER_INNINGS_CTES},
p AS (SELECT batter, batting_position, team_batting, count(*) AS innings_count
      FROM bbm WHERE batter IS NOT NULL GROUP BY batter, batting_position, team_batting),
b AS (SELECT *, row_number() OVER (PARTITION BY batter ORDER BY innings_count DESC, batting_position NULLS LAST,
        team_batting NULLS LAST) AS _r FROM p)
SELECT batter, batting_position, team_batting, innings_count,
  CASE WHEN batting_position <= 2 THEN 'Opener' WHEN batting_position = 3 THEN 'Top Order'
       WHEN batting_position <= 5 THEN 'Middle Order' WHEN batting_position <= 7 THEN 'Finisher'
       WHEN batting_position IS NOT NULL THEN 'Lower Order' ELSE 'Unknown' END AS role
FROM b WHERE _r = 1"""

SERVE_DANGERMEN_SQL = f"""WITH {r.SILVER_CTES},
p AS (
  SELECT batter, batter_id, bowler, bowler_id, count(*) AS balls, CAST(sum(runs_batter) AS BIGINT) AS runs,
    count(*) FILTER (WHERE is_bowler_wicket) AS dismissals, count(*) FILTER (WHERE is_dot_ball) AS dot_balls
  FROM silver WHERE is_legal GROUP BY batter, batter_id, bowler, bowler_id HAVING count(*) >= 12),
q AS (SELECT *, round(runs::DOUBLE / balls * 100, 2) AS strike_rate, round(dot_balls::DOUBLE / balls * 100, 2) AS dot_pct,
        round(dismissals::DOUBLE / balls, 4) AS dismissal_rate FROM p WHERE batter IS NOT NULL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY batter ORDER BY dismissal_rate DESC NULLS LAST, bowler NULLS LAST,
        bowler_id NULLS LAST, batter_id NULLS LAST) AS INTEGER) AS rank FROM q)
SELECT batter, rank, bowler, bowler_id, balls, runs, dismissals, round(strike_rate, 1) AS sr, round(dot_pct, 1) AS dot_pct,
  round(dismissal_rate * 100, 1) AS dismissal_pct, round(dismissal_rate * 100, 1) > 10 AS danger
FROM k WHERE rank <= 6"""

BATTING_POSITION_RUNNING_SQL = f"""WITH {r.SILVER_CTES},
k AS (SELECT match_id, innings_number, batter,
        min(over_number) OVER w AS first_over, min(ball_index) OVER w AS first_ball
      FROM silver
      WINDOW w AS (PARTITION BY match_id, innings_number, batter ORDER BY over_number, ball_index
                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
r AS (SELECT DISTINCT match_id, innings_number, batter,
        CAST(dense_rank() OVER (PARTITION BY match_id, innings_number ORDER BY first_over, first_ball) AS INTEGER) AS running_position
      FROM k)
SELECT *, CAST(min(running_position) OVER (PARTITION BY match_id, innings_number, batter) AS INTEGER) AS min_position FROM r"""

GOLD_REGISTRY_ENRICH_SQL = f"""WITH {_BAT},
{_BOWL.split(r.SILVER_CTES, 1)[1].lstrip(",")}
SELECT 'batter' AS entity_type, batter AS player, batter_id AS player_id, unique_name, key_cricinfo, key_cricketarchive,
  cricinfo_url, cricinfo_url IS NOT NULL AS has_url FROM bat_career
UNION ALL
SELECT 'bowler', bowler, bowler_id, unique_name, key_cricinfo, key_cricketarchive, cricinfo_url, cricinfo_url IS NOT NULL
FROM bowl_career"""

BOWLER_SPELLS_SQL = f"""WITH {r.SILVER_CTES},
o AS (SELECT match_id, innings_number, bowler, bowler_id, over_number,
        count(*) FILTER (WHERE is_legal) AS balls, CAST(sum(runs_for_bowler) AS BIGINT) AS runs,
        count(*) FILTER (WHERE is_bowler_wicket) AS wickets
      FROM silver GROUP BY match_id, innings_number, bowler, bowler_id, over_number),
s AS (SELECT *, CAST(coalesce(over_number - lag(over_number) OVER w > 2, true) AS INTEGER) AS _start
      FROM o WINDOW w AS (PARTITION BY match_id, innings_number, bowler, bowler_id ORDER BY over_number)),
n AS (SELECT *, CAST(sum(_start) OVER (PARTITION BY match_id, innings_number, bowler, bowler_id ORDER BY over_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell_number FROM s)
SELECT match_id, innings_number, bowler, bowler_id, spell_number, min(over_number) AS first_over,
  max(over_number) AS last_over, count(*) AS overs, CAST(sum(balls) AS BIGINT) AS balls, CAST(sum(runs) AS BIGINT) AS runs,
  CAST(sum(wickets) AS BIGINT) AS wickets,
  CASE WHEN sum(balls) <> 0 THEN round(sum(runs)::DOUBLE / sum(balls) * 6, 2) END AS economy
FROM n GROUP BY match_id, innings_number, bowler, bowler_id, spell_number"""
