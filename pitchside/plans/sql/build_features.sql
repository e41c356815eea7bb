WITH RECURSIVE {{features}}
SELECT * FROM features
