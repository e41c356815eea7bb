WITH {{ties}}
SELECT league_id, stage, team, n FROM counts
