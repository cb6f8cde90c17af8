-- Teammate pairs per weekend and team (driver 1 = smaller id), compared on best time.
-- needs: stg_qualifying, dim_races
SELECT a.series_id, a.season, a.round, a.constructor_id, a.constructor_name,
       a.driver_id AS driver_1_id, a.driver_code AS driver_1_code, a.driver_name AS driver_1_name,
       b.driver_id AS driver_2_id, b.driver_code AS driver_2_code, b.driver_name AS driver_2_name,
       a.best_time_ms AS driver_1_time_ms, b.best_time_ms AS driver_2_time_ms,
       a.position AS driver_1_pos, b.position AS driver_2_pos,
       r.round_label, r.locality,
       a.best_time_ms - b.best_time_ms AS gap_ms,
       CASE WHEN a.best_time_ms < b.best_time_ms THEN a.driver_code
            WHEN b.best_time_ms < a.best_time_ms THEN b.driver_code
            ELSE 'TIE' END AS faster_driver_code,
       a.best_time_ms IS NOT NULL AND b.best_time_ms IS NOT NULL AS both_set_time
FROM stg_qualifying a
JOIN stg_qualifying b
  ON a.series_id = b.series_id AND a.season = b.season AND a.round = b.round
 AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
LEFT JOIN dim_races r ON r.series_id = a.series_id AND r.season = a.season AND r.round = a.round
