WITH RECURSIVE {{state}}
SELECT league_id, team, elo FROM (
    SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY elo DESC, team ASC) AS r FROM state
) WHERE r = 1
