WITH {{shares}}
SELECT d.doc_id, d.league_id, coalesce(sum(s.p_champion * s.p_champion), 0::DOUBLE) AS hhi
FROM doc_ids d LEFT JOIN shares s USING (doc_id) GROUP BY d.doc_id, d.league_id
