WITH {{shares}},
sums AS (
    SELECT doc_id, count(*)::DOUBLE AS field, sum(p_quarterfinalist) AS quarterfinalist,
           sum(p_semifinalist) AS semifinalist, sum(p_finalist) AS finalist, sum(p_champion) AS champion
    FROM shares GROUP BY doc_id
)
SELECT doc_id, 'field' AS stage, field AS expected_clubs FROM sums
UNION ALL SELECT doc_id, 'quarterfinalist', quarterfinalist FROM sums
UNION ALL SELECT doc_id, 'semifinalist', semifinalist FROM sums
UNION ALL SELECT doc_id, 'finalist', finalist FROM sums
UNION ALL SELECT doc_id, 'champion', champion FROM sums
