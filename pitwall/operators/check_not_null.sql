-- NULL counts of the 31 declared not-null columns.
-- needs: stg_qualifying, stg_sprint_results, stg_results, stg_driver_standings, stg_laps, dim_drivers, dim_constructors, dim_dnf_status, mart_qualifying_h2h, mart_pit_stop_h2h, mart_sprint_h2h, mart_season_summary, mart_race_h2h, mart_points_trajectory, mart_lap_pace, mart_lap_pace_summary, mart_season_narrative
SELECT 'stg_qualifying' AS table_name, 'driver_id' AS column_name, CAST(count(*) FILTER (WHERE driver_id IS NULL) AS BIGINT) AS failures FROM stg_qualifying
UNION ALL SELECT 'stg_qualifying', 'season', count(*) FILTER (WHERE season IS NULL) FROM stg_qualifying
UNION ALL SELECT 'stg_qualifying', 'round', count(*) FILTER (WHERE round IS NULL) FROM stg_qualifying
UNION ALL SELECT 'stg_sprint_results', 'driver_id', count(*) FILTER (WHERE driver_id IS NULL) FROM stg_sprint_results
UNION ALL SELECT 'stg_sprint_results', 'season', count(*) FILTER (WHERE season IS NULL) FROM stg_sprint_results
UNION ALL SELECT 'stg_sprint_results', 'round', count(*) FILTER (WHERE round IS NULL) FROM stg_sprint_results
UNION ALL SELECT 'stg_results', 'driver_id', count(*) FILTER (WHERE driver_id IS NULL) FROM stg_results
UNION ALL SELECT 'stg_driver_standings', 'driver_id', count(*) FILTER (WHERE driver_id IS NULL) FROM stg_driver_standings
UNION ALL SELECT 'stg_laps', 'driver_id', count(*) FILTER (WHERE driver_id IS NULL) FROM stg_laps
UNION ALL SELECT 'stg_laps', 'lap_number', count(*) FILTER (WHERE lap_number IS NULL) FROM stg_laps
UNION ALL SELECT 'dim_drivers', 'driver_id', count(*) FILTER (WHERE driver_id IS NULL) FROM dim_drivers
UNION ALL SELECT 'dim_constructors', 'constructor_id', count(*) FILTER (WHERE constructor_id IS NULL) FROM dim_constructors
UNION ALL SELECT 'dim_dnf_status', 'status', count(*) FILTER (WHERE status IS NULL) FROM dim_dnf_status
UNION ALL SELECT 'mart_qualifying_h2h', 'season', count(*) FILTER (WHERE season IS NULL) FROM mart_qualifying_h2h
UNION ALL SELECT 'mart_qualifying_h2h', 'constructor_id', count(*) FILTER (WHERE constructor_id IS NULL) FROM mart_qualifying_h2h
UNION ALL SELECT 'mart_pit_stop_h2h', 'season', count(*) FILTER (WHERE season IS NULL) FROM mart_pit_stop_h2h
UNION ALL SELECT 'mart_pit_stop_h2h', 'constructor_id', count(*) FILTER (WHERE constructor_id IS NULL) FROM mart_pit_stop_h2h
UNION ALL SELECT 'mart_sprint_h2h', 'season', count(*) FILTER (WHERE season IS NULL) FROM mart_sprint_h2h
UNION ALL SELECT 'mart_sprint_h2h', 'constructor_id', count(*) FILTER (WHERE constructor_id IS NULL) FROM mart_sprint_h2h
UNION ALL SELECT 'mart_season_summary', 'season', count(*) FILTER (WHERE season IS NULL) FROM mart_season_summary
UNION ALL SELECT 'mart_season_summary', 'constructor_id', count(*) FILTER (WHERE constructor_id IS NULL) FROM mart_season_summary
UNION ALL SELECT 'mart_race_h2h', 'season', count(*) FILTER (WHERE season IS NULL) FROM mart_race_h2h
UNION ALL SELECT 'mart_points_trajectory', 'driver_id', count(*) FILTER (WHERE driver_id IS NULL) FROM mart_points_trajectory
UNION ALL SELECT 'mart_lap_pace', 'season', count(*) FILTER (WHERE season IS NULL) FROM mart_lap_pace
UNION ALL SELECT 'mart_lap_pace', 'driver_id', count(*) FILTER (WHERE driver_id IS NULL) FROM mart_lap_pace
UNION ALL SELECT 'mart_lap_pace_summary', 'season', count(*) FILTER (WHERE season IS NULL) FROM mart_lap_pace_summary
UNION ALL SELECT 'mart_lap_pace_summary', 'driver_id', count(*) FILTER (WHERE driver_id IS NULL) FROM mart_lap_pace_summary
UNION ALL SELECT 'mart_season_narrative', 'season', count(*) FILTER (WHERE season IS NULL) FROM mart_season_narrative
UNION ALL SELECT 'mart_season_narrative', 'constructor_id', count(*) FILTER (WHERE constructor_id IS NULL) FROM mart_season_narrative
UNION ALL SELECT 'mart_season_narrative', 'driver_1_code', count(*) FILTER (WHERE driver_1_code IS NULL) FROM mart_season_narrative
UNION ALL SELECT 'mart_season_narrative', 'driver_2_code', count(*) FILTER (WHERE driver_2_code IS NULL) FROM mart_season_narrative
