-- Pace summary rows of both codes in the pairing's team.
-- needs: mart_race_h2h, mart_lap_pace_summary
SELECT p.series_id, p.season, p.constructor_id, p.driver_1_code, p.driver_2_code,
       s.round, s.round_label, s.locality, s.driver_id, s.driver_code, s.constructor_name, s.lap_count,
       s.avg_lap_s, s.median_lap_s, s.stddev_lap_s, s.p25_lap_s, s.p75_lap_s, s.fastest_lap_s, s.slowest_lap_s,
       s.iqr_s, s.consistency_score
FROM (SELECT DISTINCT series_id, season, constructor_id, driver_1_code, driver_2_code FROM mart_race_h2h) p
JOIN mart_lap_pace_summary s
  ON s.series_id = p.series_id AND s.season = p.season AND s.constructor_id = p.constructor_id
 AND (s.driver_code = p.driver_1_code OR s.driver_code = p.driver_2_code)
