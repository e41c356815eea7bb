WITH RECURSIVE {{state}}
SELECT t.tie_id, t.league_id, t.bracket_id, t.round, t.pair, t.home_team, t.away_team,
       h.elo AS home_elo_pre, a.elo AS away_elo_pre, h.scored_avg AS home_scored_avg, h.conceded_avg AS home_conceded_avg,
       a.scored_avg AS away_scored_avg, a.conceded_avg AS away_conceded_avg
FROM knockout_ties t
JOIN state h ON h.league_id = t.league_id AND h.team = t.home_team
JOIN state a ON a.league_id = t.league_id AND a.team = t.away_team
