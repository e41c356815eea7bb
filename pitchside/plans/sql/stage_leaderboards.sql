WITH {{ties}}
SELECT league_id, stage, rank, team, n, p FROM (
    SELECT *, row_number() OVER (PARTITION BY league_id, stage ORDER BY n DESC, team ASC)::INTEGER AS rank
    FROM odds WHERE stage IN ('champion', 'runner_up', 'finalist', 'semifinalist')
) WHERE stage = 'champion' OR rank <= 10
