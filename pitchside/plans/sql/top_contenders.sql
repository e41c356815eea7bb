WITH {{title_table}}
SELECT * FROM title_table WHERE rank <= 5
