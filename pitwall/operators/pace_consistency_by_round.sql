-- Consistency columns of pace_summary.
-- needs: pace_summary
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label, driver_id, driver_code, consistency_score, stddev_lap_s, iqr_s
FROM pace_summary
