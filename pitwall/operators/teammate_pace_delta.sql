-- Median gap between teammates over the laps both kept, per weekend.
-- needs: mart_race_h2h, mart_lap_pace
SELECT t.* EXCLUDE (gap), gap / 1000 AS median_gap_s,
       CASE WHEN gap > 0 THEN driver_1_id WHEN gap < 0 THEN driver_2_id END AS faster_driver_id
FROM (
    SELECT p.series_id, p.season, p.round, p.round_label, p.constructor_id, p.driver_1_id, p.driver_1_code, p.driver_2_id, p.driver_2_code,
           count(*) AS shared_laps, median(CAST(round(b.lap_time_s * 1000) AS BIGINT) - CAST(round(a.lap_time_s * 1000) AS BIGINT)) AS gap
    FROM mart_race_h2h p
    JOIN mart_lap_pace a ON a.series_id = p.series_id AND a.season = p.season AND a.round = p.round
                        AND a.constructor_id = p.constructor_id AND a.driver_id = p.driver_1_id
    JOIN mart_lap_pace b ON b.series_id = p.series_id AND b.season = p.season AND b.round = p.round
                        AND b.constructor_id = p.constructor_id AND b.driver_id = p.driver_2_id AND b.lap_number = a.lap_number
    GROUP BY ALL
) AS t
