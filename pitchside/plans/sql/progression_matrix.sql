WITH {{title_table}}
SELECT doc_id, rank, team,
       round_even(p_semifinalist * 100::DOUBLE, 2) AS semifinal_pct,
       round_even(p_finalist * 100::DOUBLE, 2) AS final_pct,
       round_even(p_champion * 100::DOUBLE, 2) AS champion_pct
FROM title_table
