WITH {{ties}}
SELECT league_id, stage, team, n, p FROM odds
