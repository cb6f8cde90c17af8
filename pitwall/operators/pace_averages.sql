-- Season mean score (1 dp) and mean round median (3 dp) per pairing and code, within the team.
-- needs: mart_season_summary, mart_lap_pace_summary
SELECT p.series_id, p.season, p.constructor_id, p.driver_1_code, p.driver_2_code, s.driver_code,
       s.avg_consistency, s.avg_median_lap
FROM (SELECT DISTINCT series_id, season, constructor_id, driver_1_code, driver_2_code FROM mart_season_summary) p
JOIN (
    SELECT series_id, season, constructor_id, driver_code,
           floor((2 * sum(CAST(round(consistency_score * 10) AS BIGINT)) + count(consistency_score)) / (2 * count(consistency_score))) / 10 AS avg_consistency,
           floor((2 * sum(CAST(round(median_lap_s * 1000) AS BIGINT)) + count(median_lap_s)) / (2 * count(median_lap_s))) / 1000 AS avg_median_lap
    FROM mart_lap_pace_summary GROUP BY series_id, season, constructor_id, driver_code
) s ON s.series_id = p.series_id AND s.season = p.season AND s.constructor_id = p.constructor_id
   AND (s.driver_code = p.driver_1_code OR s.driver_code = p.driver_2_code)
