SELECT league_id, count(DISTINCT team)::BIGINT AS teams FROM (
    SELECT league_id, home_team AS team FROM match_log UNION ALL SELECT league_id, away_team FROM match_log
) GROUP BY league_id
