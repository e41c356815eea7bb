WITH {{shares}},
title AS (
    SELECT doc_id, count(*)::BIGINT AS title_teams, max(p_champion) AS highest, min(p_champion) AS lowest
    FROM shares WHERE p_champion > 0 GROUP BY doc_id
)
SELECT d.doc_id, coalesce(t.title_teams, 0)::BIGINT AS title_teams, t.highest, t.lowest, t.highest / t.lowest AS ratio
FROM doc_ids d LEFT JOIN title t USING (doc_id)
