-- Grid minus finish per side where both grids and finishes are above 0.
-- needs: mart_race_h2h
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label, 1 AS driver_order, driver_1_code AS driver_code, driver_1_grid - driver_1_finish AS places_gained
FROM mart_race_h2h WHERE driver_1_grid > 0 AND driver_2_grid > 0 AND driver_1_finish > 0 AND driver_2_finish > 0
UNION ALL
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label, 2, driver_2_code, driver_2_grid - driver_2_finish
FROM mart_race_h2h WHERE driver_1_grid > 0 AND driver_2_grid > 0 AND driver_1_finish > 0 AND driver_2_finish > 0
