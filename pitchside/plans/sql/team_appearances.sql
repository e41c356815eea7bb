SELECT match_id, 'home' AS side, league_id, date, home_team AS team, away_team AS opponent, home_goals AS scored, away_goals AS conceded FROM match_log
UNION ALL
SELECT match_id, 'away' AS side, league_id, date, away_team AS team, home_team AS opponent, away_goals AS scored, home_goals AS conceded FROM match_log
