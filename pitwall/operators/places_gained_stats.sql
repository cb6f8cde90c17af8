-- Mean places gained (1 dp) and best recovery per side.
-- needs: mart_race_h2h
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, driver_1_code AS d1_code, driver_2_code AS d2_code,
       sign(sum(g1)) * floor((2 * 10 * abs(sum(g1)) + count(*)) / (2 * count(*))) / 10 AS d1_avg_places,
       sign(sum(g2)) * floor((2 * 10 * abs(sum(g2)) + count(*)) / (2 * count(*))) / 10 AS d2_avg_places,
       max(g1) AS d1_best_recovery, max(g2) AS d2_best_recovery
FROM (SELECT *, driver_1_grid - driver_1_finish AS g1, driver_2_grid - driver_2_finish AS g2 FROM mart_race_h2h
      WHERE driver_1_grid > 0 AND driver_2_grid > 0 AND driver_1_finish > 0 AND driver_2_finish > 0) AS counted
GROUP BY series_id, season, constructor_id, driver_1_code, driver_2_code
