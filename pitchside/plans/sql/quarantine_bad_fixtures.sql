SELECT payload_id, league_id, season_year, http_status, reason FROM (
    SELECT *, CASE
        WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
        WHEN NOT coalesce(json_valid(body), FALSE) OR json_type(body) <> 'OBJECT' THEN 'unparsable'
        WHEN coalesce(json_type(body, '$.fixtures'), 'NULL') <> 'ARRAY' THEN 'no_fixtures'
    END AS reason FROM fixture_payloads
) WHERE reason IS NOT NULL
