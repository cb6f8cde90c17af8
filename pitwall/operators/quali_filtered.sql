-- All rows of mart_qualifying_h2h (every pairing).
-- needs: mart_qualifying_h2h
SELECT * FROM mart_qualifying_h2h
