-- Race wins and points per side per pairing.
-- needs: mart_race_h2h
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code,
       CAST(count(*) FILTER (WHERE race_winner_code = driver_1_code) AS BIGINT) AS d1_race_wins,
       CAST(count(*) FILTER (WHERE race_winner_code = driver_2_code) AS BIGINT) AS d2_race_wins,
       driver_1_code AS d1_code, driver_2_code AS d2_code,
       sum(driver_1_points) AS d1_total_points, sum(driver_2_points) AS d2_total_points
FROM mart_race_h2h GROUP BY series_id, season, constructor_id, driver_1_code, driver_2_code
