WITH {{ties}}
SELECT league_id, bracket_id, (round + 1)::INTEGER AS round, pair::INTEGER AS slot, winner AS team FROM (
    SELECT *, count(*) FILTER (WHERE winner IS NULL) OVER (PARTITION BY bracket_id, round) AS open_ties FROM ties
) WHERE open_ties = 0 AND round BETWEEN 1 AND 3
