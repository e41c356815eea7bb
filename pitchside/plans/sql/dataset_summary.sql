WITH teams AS (
    SELECT league_id, count(DISTINCT team)::BIGINT AS teams FROM (
        SELECT league_id, home_team AS team FROM match_log UNION ALL SELECT league_id, away_team FROM match_log
    ) GROUP BY league_id
)
SELECT m.league_id, count(*)::BIGINT AS rows, count(DISTINCT season)::BIGINT AS seasons, any_value(t.teams) AS teams,
       min(date) AS first_date, max(date) AS last_date
FROM match_log m JOIN teams t USING (league_id) GROUP BY m.league_id
