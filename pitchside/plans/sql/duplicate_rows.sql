SELECT league_id, sum(c)::BIGINT AS rows, sum(c - 1)::BIGINT AS duplicates FROM (
    SELECT league_id, count(*) AS c FROM match_log
    GROUP BY league_id, fixture_id, season, date, home_team, away_team, home_goals, away_goals,
             result, stage, status, source, home_xg, away_xg
) GROUP BY league_id
