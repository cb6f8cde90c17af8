-- Totals over laps both sides kept (every side-1 row matched with every side-2 row).
-- needs: mart_race_h2h, mart_lap_pace
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label, driver_1_code AS d1_code, driver_2_code AS d2_code,
       CAST(ms1 AS DOUBLE) / 1000 AS d1_total_time, CAST(ms2 AS DOUBLE) / 1000 AS d2_total_time,
       CAST(ms2 - ms1 AS DOUBLE) / 1000 AS time_gap_s,
       CASE WHEN ms1 < ms2 THEN driver_1_code WHEN ms2 < ms1 THEN driver_2_code ELSE 'Even' END AS faster_driver
FROM (
    SELECT p.series_id, p.season, p.constructor_id, p.driver_1_code, p.driver_2_code, a.round, a.round_label,
           sum(CAST(round(a.lap_time_s * 1000) AS BIGINT)) AS ms1, sum(CAST(round(b.lap_time_s * 1000) AS BIGINT)) AS ms2
    FROM (SELECT DISTINCT series_id, season, constructor_id, driver_1_code, driver_2_code FROM mart_race_h2h WHERE driver_1_code <> driver_2_code) p
    JOIN mart_lap_pace a ON a.series_id = p.series_id AND a.season = p.season AND a.constructor_id = p.constructor_id AND a.driver_code = p.driver_1_code
    JOIN mart_lap_pace b ON b.series_id = a.series_id AND b.season = a.season AND b.round = a.round
                        AND b.constructor_id = a.constructor_id AND b.lap_number = a.lap_number AND b.driver_code = p.driver_2_code
    GROUP BY ALL
) AS t
WHERE ms1 > 0 AND ms2 > 0
