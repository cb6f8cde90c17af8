-- Timed laps of drivers with a result, at most 1.5 x the weekend median (whole field).
-- needs: stg_laps, stg_results, dim_races
SELECT l.series_id, l.season, l.round, l.lap_number, l.driver_id, l.driver_code, l.constructor_id,
       l.constructor_name, l.lap_time_s, l.position, r.round_label, r.locality
FROM (
    SELECT x.*, median(x.ms) OVER (PARTITION BY x.series_id, x.season, x.round) AS med
    FROM (
        SELECT l.*, CAST(round(l.lap_time_s * 1000) AS BIGINT) AS ms,
               s.driver_code, s.constructor_id, s.constructor_name
        FROM stg_laps l
        JOIN stg_results s ON s.series_id = l.series_id AND s.season = l.season AND s.round = l.round AND s.driver_id = l.driver_id
        WHERE l.lap_time_s IS NOT NULL
    ) AS x
) AS l
LEFT JOIN dim_races r ON r.series_id = l.series_id AND r.season = l.season AND r.round = l.round
WHERE 2 * l.ms <= 3 * l.med
