WITH RECURSIVE {{final}}
SELECT league_id, count(*)::BIGINT AS teams, sum(elo) AS total, 1500::DOUBLE * count(*) AS expected,
       sum(elo) - 1500::DOUBLE * count(*) AS gap
FROM final GROUP BY league_id
