-- Signed and absolute qualifying gaps where both set a time, with labels.
-- needs: mart_qualifying_h2h
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label, abs(gap_ms) AS gap_abs_ms, faster_driver_code,
       driver_1_code || ' (' || CAST(driver_1_time_ms AS VARCHAR) || ' ms)' AS d1_label,
       driver_2_code || ' (' || CAST(driver_2_time_ms AS VARCHAR) || ' ms)' AS d2_label,
       gap_ms
FROM mart_qualifying_h2h WHERE both_set_time
