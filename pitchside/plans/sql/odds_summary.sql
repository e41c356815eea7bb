WITH {{title_table}}
SELECT doc_id, count(*)::BIGINT AS teams,
       arg_min(team, (-p_champion, team)) AS favourite, max(p_champion) AS favourite_p,
       arg_min(team, (p_champion, team)) AS underdog, min(p_champion) AS underdog_p,
       avg(p_champion) AS mean_p_champion, avg(p_runner_up) AS mean_p_runner_up, avg(p_finalist) AS mean_p_finalist,
       avg(p_semifinalist) AS mean_p_semifinalist, avg(p_quarterfinalist) AS mean_p_quarterfinalist
FROM title_table GROUP BY doc_id
