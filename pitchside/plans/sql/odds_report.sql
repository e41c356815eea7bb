WITH {{shares}},
title AS (SELECT * FROM shares WHERE p_champion > 0)
SELECT doc_id, league_id, team, p_champion, p_runner_up, p_finalist, p_semifinalist, p_quarterfinalist,
       row_number() OVER (PARTITION BY doc_id ORDER BY p_champion DESC, team ASC)::INTEGER AS rank,
       p_champion >= quantile_cont(p_champion, 0.75) OVER (PARTITION BY doc_id) AS top_quartile
FROM title
