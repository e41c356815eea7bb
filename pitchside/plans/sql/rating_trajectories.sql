WITH RECURSIVE {{rated}}
SELECT league_id, match_id, 'home' AS side, home_team AS team, home_elo_pre AS elo_pre, home_elo_post AS elo_post FROM rated
UNION ALL
SELECT league_id, match_id, 'away' AS side, away_team AS team, away_elo_pre AS elo_pre, away_elo_post AS elo_post FROM rated
