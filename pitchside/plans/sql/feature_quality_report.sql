WITH RECURSIVE {{features}},
teams AS (
    SELECT league_id, count(DISTINCT team)::BIGINT AS teams FROM (
        SELECT league_id, home_team AS team FROM features UNION ALL SELECT league_id, away_team FROM features
    ) GROUP BY league_id
),
dups AS (
    SELECT league_id, sum(c - 1)::BIGINT AS duplicates FROM (
        SELECT league_id, count(*) AS c FROM features
        GROUP BY league_id, season, date, home_team, away_team, home_elo_pre, away_elo_pre,
                 home_scored_avg, home_conceded_avg, away_scored_avg, away_conceded_avg, target
    ) GROUP BY league_id
)
SELECT f.league_id, count(*)::BIGINT AS rows, count(DISTINCT season)::BIGINT AS seasons, any_value(t.teams) AS teams,
       sum((league_id IS NULL)::INT + (match_id IS NULL)::INT + (season IS NULL)::INT + (date IS NULL)::INT
           + (home_team IS NULL)::INT + (away_team IS NULL)::INT + (home_elo_pre IS NULL)::INT + (away_elo_pre IS NULL)::INT
           + (home_scored_avg IS NULL)::INT + (home_conceded_avg IS NULL)::INT + (away_scored_avg IS NULL)::INT
           + (away_conceded_avg IS NULL)::INT + (target IS NULL)::INT)::BIGINT AS missing_cells,
       any_value(d.duplicates) AS duplicates, min(date) AS first_date, max(date) AS last_date,
       100::DOUBLE * count(*) FILTER (WHERE target = 1) / count(*) AS home_pct,
       100::DOUBLE * count(*) FILTER (WHERE target = 0) / count(*) AS draw_pct,
       100::DOUBLE * count(*) FILTER (WHERE target = 2) / count(*) AS away_pct
FROM features f JOIN teams t USING (league_id) JOIN dups d USING (league_id)
GROUP BY f.league_id
