SELECT DISTINCT league_id, team FROM (
    SELECT league_id, home_team AS team FROM match_log UNION ALL SELECT league_id, away_team FROM match_log
) WHERE team IS NOT NULL
