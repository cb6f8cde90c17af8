-- All rows of mart_sprint_h2h (every pairing).
-- needs: mart_sprint_h2h
SELECT * FROM mart_sprint_h2h
