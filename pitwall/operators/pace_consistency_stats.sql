-- Mean score (1 dp) and mean stddev (3 dp) per side; both sides must have rows.
-- needs: pace_summary
SELECT a.series_id, a.season, a.constructor_id, a.driver_1_code, a.driver_2_code,
       a.driver_1_code AS d1_code, a.driver_2_code AS d2_code,
       a.s AS d1_avg_consistency, b.s AS d2_avg_consistency, a.sd AS d1_avg_stddev, b.sd AS d2_avg_stddev
FROM (
    SELECT series_id, season, constructor_id, driver_1_code, driver_2_code,
           floor((2 * sum(CAST(round(consistency_score * 10) AS BIGINT)) + count(consistency_score)) / (2 * count(consistency_score))) / 10 AS s,
           floor((2 * sum(CAST(round(stddev_lap_s * 1000) AS BIGINT)) + count(stddev_lap_s)) / (2 * count(stddev_lap_s))) / 1000 AS sd
    FROM pace_summary WHERE driver_code = driver_1_code GROUP BY series_id, season, constructor_id, driver_1_code, driver_2_code
) a
JOIN (
    SELECT series_id, season, constructor_id, driver_1_code, driver_2_code,
           floor((2 * sum(CAST(round(consistency_score * 10) AS BIGINT)) + count(consistency_score)) / (2 * count(consistency_score))) / 10 AS s,
           floor((2 * sum(CAST(round(stddev_lap_s * 1000) AS BIGINT)) + count(stddev_lap_s)) / (2 * count(stddev_lap_s))) / 1000 AS sd
    FROM pace_summary WHERE driver_code = driver_2_code GROUP BY series_id, season, constructor_id, driver_1_code, driver_2_code
) b ON a.series_id = b.series_id AND a.season = b.season AND a.constructor_id = b.constructor_id
   AND a.driver_1_code = b.driver_1_code AND a.driver_2_code = b.driver_2_code
