WITH RECURSIVE {{features}}
SELECT target, count(*)::BIGINT AS n, 100::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM features GROUP BY target
