WITH hits AS (
    SELECT a.target, l.league_id, l.list_pos, l.name
    FROM league_aliases a JOIN leagues l ON length(a.alias) > 0 AND contains(upper(l.name), upper(a.alias))
),
first AS (
    SELECT target, arg_min(league_id, (list_pos, league_id)) AS league_id, arg_min(name, (list_pos, league_id)) AS name
    FROM hits GROUP BY target
)
SELECT t.target, f.league_id, f.name FROM (SELECT DISTINCT target FROM league_aliases) t LEFT JOIN first f USING (target)
