WITH {{ties}},
champions AS (
    SELECT league_id, count(*)::BIGINT AS title_teams,
           arg_min(team, (-n, team)) AS favourite, arg_min(p, (-n, team)) AS favourite_p,
           min(p) AS lowest_p, sum(p * p) AS hhi
    FROM odds WHERE stage = 'champion' GROUP BY league_id
)
SELECT b.league_id, b.brackets, coalesce(c.title_teams, 0)::BIGINT AS title_teams, c.favourite, c.favourite_p, c.lowest_p,
       c.favourite_p / c.lowest_p AS spread, coalesce(c.hhi, 0::DOUBLE) AS hhi
FROM brackets b LEFT JOIN champions c USING (league_id)
