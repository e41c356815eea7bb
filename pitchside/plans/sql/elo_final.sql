WITH RECURSIVE {{final}}
SELECT league_id, team, elo, matches FROM final
