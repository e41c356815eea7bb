SELECT match_id, league_id, fixture_id, season, date, home_team, away_team, home_goals, away_goals, result, stage, status, source, extracted_at,
       CASE WHEN isnan(home_xg) THEN NULL ELSE home_xg END AS home_xg,
       CASE WHEN isnan(away_xg) THEN NULL ELSE away_xg END AS away_xg
FROM match_log
