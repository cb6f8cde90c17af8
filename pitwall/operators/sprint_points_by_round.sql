-- Sprint points per side per round, long form.
-- needs: mart_sprint_h2h
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label, driver_1_code AS driver_code, driver_1_points AS points FROM mart_sprint_h2h
UNION ALL
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label, driver_2_code, driver_2_points FROM mart_sprint_h2h
