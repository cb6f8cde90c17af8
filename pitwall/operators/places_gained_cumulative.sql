-- Running places gained per side (ties within a round ordered by the pair's driver ids).
-- needs: mart_race_h2h
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label, driver_order, driver_code,
       CAST(sum(places_gained) OVER (PARTITION BY series_id, season, constructor_id, driver_1_code, driver_2_code, driver_order
                                     ORDER BY round, driver_1_id, driver_2_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_places_gained
FROM (
    SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label, driver_1_id, driver_2_id,
           1 AS driver_order, driver_1_code AS driver_code, driver_1_grid - driver_1_finish AS places_gained
    FROM mart_race_h2h WHERE driver_1_grid > 0 AND driver_2_grid > 0 AND driver_1_finish > 0 AND driver_2_finish > 0
    UNION ALL
    SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label, driver_1_id, driver_2_id,
           2, driver_2_code, driver_2_grid - driver_2_finish
    FROM mart_race_h2h WHERE driver_1_grid > 0 AND driver_2_grid > 0 AND driver_1_finish > 0 AND driver_2_finish > 0
) AS sides
