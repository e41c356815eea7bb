WITH {{matches}},
complete AS (
    SELECT * FROM matches
    WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND home_goals IS NOT NULL AND away_goals IS NOT NULL
),
totals AS (
    SELECT league_id, season, team, count(*) AS played, count(*) FILTER (own > other) AS won,
           count(*) FILTER (own = other) AS drawn, count(*) FILTER (own < other) AS lost,
           sum(own)::BIGINT AS scored, sum(other)::BIGINT AS conceded,
           3 * count(*) FILTER (own > other) + count(*) FILTER (own = other) AS points
    FROM (
        SELECT league_id, season, home_team AS team, home_goals AS own, away_goals AS other FROM complete
        UNION ALL SELECT league_id, season, away_team, away_goals, home_goals FROM complete
    ) GROUP BY league_id, season, team
)
SELECT *, row_number() OVER (PARTITION BY league_id, season
    ORDER BY points DESC, scored - conceded DESC, scored DESC, team)::INTEGER AS rank
FROM totals
