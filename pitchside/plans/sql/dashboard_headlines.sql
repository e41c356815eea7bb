WITH RECURSIVE {{state}},
{{shares}},
top AS (
    SELECT league_id, team AS top_rated, elo AS top_elo FROM (
        SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY elo DESC, team ASC) AS r FROM state
    ) WHERE r = 1
),
title AS (
    SELECT doc_id, count(*)::BIGINT AS title_teams, max(p_champion) / min(p_champion) AS ratio,
           arg_min(team, (-p_champion, team)) AS favourite, max(p_champion) AS favourite_p,
           sum(p_champion * p_champion) AS hhi
    FROM shares WHERE p_champion > 0 GROUP BY doc_id
)
SELECT d.doc_id, d.league_id, t.favourite, coalesce(t.favourite_p, 0::DOUBLE) AS favourite_p,
       coalesce(t.hhi, 0::DOUBLE) AS hhi, coalesce(t.title_teams, 0)::BIGINT AS title_teams, t.ratio,
       top.top_rated, top.top_elo
FROM doc_ids d LEFT JOIN title t USING (doc_id) LEFT JOIN top USING (league_id)
