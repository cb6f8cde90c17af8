-- Qualifying wins per driver per pairing where both set a time.
-- needs: mart_qualifying_h2h
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, faster_driver_code AS driver_code, CAST(count(*) AS BIGINT) AS wins
FROM mart_qualifying_h2h
WHERE both_set_time AND faster_driver_code IS NOT NULL AND faster_driver_code <> 'TIE'
GROUP BY series_id, season, constructor_id, driver_1_code, driver_2_code, faster_driver_code
