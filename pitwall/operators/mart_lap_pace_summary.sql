-- Per weekend and driver: lap statistics rounded to the ms and a consistency score.
-- needs: mart_lap_pace
SELECT series_id, season, round, round_label, locality, driver_id, driver_code, constructor_id, constructor_name,
       lap_count,
       CAST(floor((2 * sum_ms + lap_count) / (2 * lap_count)) AS DOUBLE) / 1000 AS avg_lap_s,
       CAST(med AS DOUBLE) / 1000 AS median_lap_s,
       CASE WHEN lap_count > 1 THEN CAST(floor(sqrt(CAST(lap_count * sum_sq - sum_ms * sum_ms AS DOUBLE)
                                                     / CAST(lap_count * (lap_count - 1) AS DOUBLE)) + 0.5) AS DOUBLE) / 1000 END AS stddev_lap_s,
       CAST(p25 AS DOUBLE) / 1000 AS p25_lap_s,
       CAST(p75 AS DOUBLE) / 1000 AS p75_lap_s,
       CAST(min_ms AS DOUBLE) / 1000 AS fastest_lap_s,
       CAST(max_ms AS DOUBLE) / 1000 AS slowest_lap_s,
       CAST(p75 - p25 AS DOUBLE) / 1000 AS iqr_s,
       CASE WHEN med > 0 THEN
           CASE WHEN 6000 * med - 100000 * (p75 - p25) <= 0 THEN 0.0
                ELSE CAST(floor((2 * (6000 * med - 100000 * (p75 - p25)) + 6 * med) / (12 * med)) AS DOUBLE) / 10 END
       END AS consistency_score
FROM (
    SELECT series_id, season, round, round_label, locality, driver_id, driver_code, constructor_id, constructor_name,
           count(*) AS lap_count,
           sum(ms) AS sum_ms, sum(ms * ms) AS sum_sq, min(ms) AS min_ms, max(ms) AS max_ms,
           CAST(floor(quantile_cont(ms, 0.25) + 0.5) AS BIGINT) AS p25,
           CAST(floor(quantile_cont(ms, 0.5) + 0.5) AS BIGINT) AS med,
           CAST(floor(quantile_cont(ms, 0.75) + 0.5) AS BIGINT) AS p75
    FROM (SELECT *, CAST(round(lap_time_s * 1000) AS BIGINT) AS ms FROM mart_lap_pace) AS laps
    GROUP BY ALL
) AS g
