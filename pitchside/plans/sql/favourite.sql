WITH {{shares}},
best AS (
    SELECT doc_id, arg_min(team, (-p_champion, team)) AS team, max(p_champion) AS p
    FROM shares WHERE p_champion > 0 GROUP BY doc_id
)
SELECT d.doc_id, b.team, coalesce(b.p, 0::DOUBLE) AS p FROM doc_ids d LEFT JOIN best b USING (doc_id)
