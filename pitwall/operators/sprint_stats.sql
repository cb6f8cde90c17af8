-- Sprint wins and points per side per pairing.
-- needs: mart_sprint_h2h
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code,
       CAST(count(*) FILTER (WHERE sprint_winner_code = driver_1_code) AS BIGINT) AS d1_sprint_wins,
       CAST(count(*) FILTER (WHERE sprint_winner_code = driver_2_code) AS BIGINT) AS d2_sprint_wins,
       driver_1_code AS d1_code, driver_2_code AS d2_code,
       sum(driver_1_points) AS d1_sprint_points, sum(driver_2_points) AS d2_sprint_points,
       CAST(count(*) AS BIGINT) AS sprint_rounds
FROM mart_sprint_h2h GROUP BY series_id, season, constructor_id, driver_1_code, driver_2_code
