-- Race wins per driver per pairing, ties excluded.
-- needs: mart_race_h2h
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, race_winner_code AS driver_code, CAST(count(*) AS BIGINT) AS wins
FROM mart_race_h2h WHERE race_winner_code IS NOT NULL AND race_winner_code <> 'TIE'
GROUP BY series_id, season, constructor_id, driver_1_code, driver_2_code, race_winner_code
