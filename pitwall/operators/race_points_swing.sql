-- Race points difference per round, equal rounds dropped.
-- needs: mart_race_h2h
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label, driver_1_points - driver_2_points AS points_swing,
       CASE WHEN driver_1_points > driver_2_points THEN driver_1_code
            WHEN driver_2_points > driver_1_points THEN driver_2_code ELSE 'Even' END AS points_leader
FROM mart_race_h2h
WHERE driver_1_points - driver_2_points IS NOT NULL AND driver_1_points - driver_2_points <> 0
