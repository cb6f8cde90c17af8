-- Qualifying record over rounds where both set a time.
-- needs: mart_qualifying_h2h
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, CAST(count(*) AS BIGINT) AS total_rounds,
       CAST(count(*) FILTER (WHERE faster_driver_code = driver_1_code) AS BIGINT) AS d1_quali_wins,
       CAST(count(*) FILTER (WHERE faster_driver_code = driver_2_code) AS BIGINT) AS d2_quali_wins,
       driver_1_code AS d1_code, driver_2_code AS d2_code,
       CAST(floor((2 * sum(abs(gap_ms)) + count(gap_ms)) / (2 * count(gap_ms))) AS DOUBLE) AS avg_gap_ms
FROM mart_qualifying_h2h WHERE both_set_time GROUP BY series_id, season, constructor_id, driver_1_code, driver_2_code
