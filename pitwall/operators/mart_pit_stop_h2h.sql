-- Teammates' stops (under 120 s, team from results) paired on equal stop number.
-- needs: stg_pit_stops, stg_results, dim_races
SELECT a.series_id, a.season, a.round, a.constructor_id, a.constructor_name,
       a.driver_id AS driver_1_id, a.driver_code AS driver_1_code, a.driver_name AS driver_1_name,
       b.driver_id AS driver_2_id, b.driver_code AS driver_2_code, b.driver_name AS driver_2_name,
       a.stop_number AS driver_1_stop_number, a.lap_number AS driver_1_lap, a.pit_duration_s AS driver_1_pit_duration_s,
       b.stop_number AS driver_2_stop_number, b.lap_number AS driver_2_lap, b.pit_duration_s AS driver_2_pit_duration_s,
       r.round_label, r.locality,
       CAST(a.ms - b.ms AS DOUBLE) / 1000 AS pit_duration_diff_s,
       CASE WHEN a.lap_number < b.lap_number THEN a.driver_code
            WHEN b.lap_number < a.lap_number THEN b.driver_code ELSE 'SAME' END AS pitted_first_code,
       CASE WHEN a.ms < b.ms THEN a.driver_code WHEN b.ms < a.ms THEN b.driver_code ELSE 'TIE' END AS faster_pit_code
FROM (
    SELECT p.*, CAST(round(p.pit_duration_s * 1000) AS BIGINT) AS ms,
           s.driver_code, s.driver_name, s.constructor_id, s.constructor_name
    FROM stg_pit_stops p
    JOIN stg_results s ON s.series_id = p.series_id AND s.season = p.season AND s.round = p.round AND s.driver_id = p.driver_id
    WHERE p.pit_duration_s IS NOT NULL AND p.pit_duration_s < 120
) a
JOIN (
    SELECT p.*, CAST(round(p.pit_duration_s * 1000) AS BIGINT) AS ms,
           s.driver_code, s.driver_name, s.constructor_id, s.constructor_name
    FROM stg_pit_stops p
    JOIN stg_results s ON s.series_id = p.series_id AND s.season = p.season AND s.round = p.round AND s.driver_id = p.driver_id
    WHERE p.pit_duration_s IS NOT NULL AND p.pit_duration_s < 120
) b
  ON a.series_id = b.series_id AND a.season = b.season AND a.round = b.round
 AND a.constructor_id = b.constructor_id AND a.stop_number = b.stop_number AND a.driver_id < b.driver_id
LEFT JOIN dim_races r ON r.series_id = a.series_id AND r.season = a.season AND r.round = a.round
