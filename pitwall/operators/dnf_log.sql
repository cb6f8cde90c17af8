-- One row per non-finish with the teammate's points.
-- needs: mart_race_h2h
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label AS race, 1 AS driver_order, driver_1_code AS driver_code, driver_1_status AS status,
       driver_1_dnf_category AS dnf_category, driver_2_points AS teammate_points
FROM mart_race_h2h WHERE driver_1_dnf_category <> 'finished'
UNION ALL
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label, 2, driver_2_code, driver_2_status, driver_2_dnf_category, driver_1_points
FROM mart_race_h2h WHERE driver_2_dnf_category <> 'finished'
