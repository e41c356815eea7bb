WITH {{matches}}
SELECT match_id, league_id, fixture_id, season, date, home_team, away_team, home_goals, away_goals, result, stage,
       status, source, extracted_at, home_xg, away_xg, copies FROM matches
