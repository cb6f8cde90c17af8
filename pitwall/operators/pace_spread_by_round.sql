-- Spread columns of pace_summary.
-- needs: pace_summary
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label, driver_id, driver_code, iqr_s, median_lap_s, fastest_lap_s, p25_lap_s, p75_lap_s
FROM pace_summary
