WITH per_column AS (
    SELECT 'match_id' AS "column", count(*) FILTER (WHERE match_id IS NULL) AS missing FROM match_log
    UNION ALL SELECT 'league_id', count(*) FILTER (WHERE league_id IS NULL) FROM match_log
    UNION ALL SELECT 'fixture_id', count(*) FILTER (WHERE fixture_id IS NULL) FROM match_log
    UNION ALL SELECT 'season', count(*) FILTER (WHERE season IS NULL) FROM match_log
    UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM match_log
    UNION ALL SELECT 'home_team', count(*) FILTER (WHERE home_team IS NULL) FROM match_log
    UNION ALL SELECT 'away_team', count(*) FILTER (WHERE away_team IS NULL) FROM match_log
    UNION ALL SELECT 'home_goals', count(*) FILTER (WHERE home_goals IS NULL) FROM match_log
    UNION ALL SELECT 'away_goals', count(*) FILTER (WHERE away_goals IS NULL) FROM match_log
    UNION ALL SELECT 'result', count(*) FILTER (WHERE result IS NULL) FROM match_log
    UNION ALL SELECT 'stage', count(*) FILTER (WHERE stage IS NULL) FROM match_log
    UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL) FROM match_log
    UNION ALL SELECT 'source', count(*) FILTER (WHERE source IS NULL) FROM match_log
    UNION ALL SELECT 'extracted_at', count(*) FILTER (WHERE extracted_at IS NULL) FROM match_log
    UNION ALL SELECT 'home_xg', count(*) FILTER (WHERE home_xg IS NULL OR isnan(home_xg)) FROM match_log
    UNION ALL SELECT 'away_xg', count(*) FILTER (WHERE away_xg IS NULL OR isnan(away_xg)) FROM match_log
)
SELECT "column", missing::BIGINT AS missing FROM per_column
UNION ALL
SELECT NULL, sum(missing)::BIGINT FROM per_column
