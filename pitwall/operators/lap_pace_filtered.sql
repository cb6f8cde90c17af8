-- Kept laps of both codes per pairing and raced round.
-- needs: mart_race_h2h, mart_lap_pace
SELECT p.series_id, p.season, p.constructor_id, p.driver_1_code, p.driver_2_code, p.round,
       l.lap_number, l.driver_id, l.driver_code, l.constructor_name, l.lap_time_s, l.position, l.round_label, l.locality
FROM (SELECT DISTINCT series_id, season, constructor_id, driver_1_code, driver_2_code, round FROM mart_race_h2h) p
JOIN mart_lap_pace l
  ON l.series_id = p.series_id AND l.season = p.season AND l.round = p.round AND l.constructor_id = p.constructor_id
 AND (l.driver_code = p.driver_1_code OR l.driver_code = p.driver_2_code)
