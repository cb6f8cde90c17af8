-- All rows of mart_race_h2h (every pairing).
-- needs: mart_race_h2h
SELECT * FROM mart_race_h2h
