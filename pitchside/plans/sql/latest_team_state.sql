WITH RECURSIVE {{state}}
SELECT * FROM state
