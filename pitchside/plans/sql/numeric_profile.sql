WITH RECURSIVE {{features}},
long AS (
    UNPIVOT features ON home_elo_pre, away_elo_pre, home_scored_avg, home_conceded_avg, away_scored_avg, away_conceded_avg
    INTO NAME "column" VALUE v
)
SELECT "column", min(v)::DOUBLE AS minimum, max(v)::DOUBLE AS maximum, avg(v)::DOUBLE AS mean FROM long GROUP BY "column"
