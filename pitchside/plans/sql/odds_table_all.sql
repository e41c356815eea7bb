WITH {{shares}}
SELECT doc_id, team, p_champion, p_finalist, p_semifinalist, p_quarterfinalist FROM shares
WHERE listed AND p_semifinalist > 0
