-- Standings rows of both drivers of each race pairing, matched by code over the season.
-- needs: mart_race_h2h, mart_points_trajectory
SELECT p.series_id, p.season, p.constructor_id, p.driver_1_code, p.driver_2_code,
       t.round, t.driver_id, t.driver_code, t.driver_name, t.constructor_id AS traj_constructor_id,
       t.standings_position, t.cumulative_points, t.wins, t.round_label, t.locality
FROM (SELECT DISTINCT series_id, season, constructor_id, driver_1_code, driver_2_code FROM mart_race_h2h) p
JOIN mart_points_trajectory t
  ON t.series_id = p.series_id AND t.season = p.season
 AND (t.driver_code = p.driver_1_code OR t.driver_code = p.driver_2_code)
