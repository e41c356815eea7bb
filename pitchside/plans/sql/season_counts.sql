SELECT season, count(*)::BIGINT AS n FROM match_log GROUP BY ROLLUP (season)
