-- Standings after each weekend with labels.
-- needs: stg_driver_standings, dim_races
SELECT s.series_id, s.season, s.round, s.driver_id, s.driver_code, s.driver_name, s.constructor_id,
       s.standings_position, s.cumulative_points, s.wins, r.round_label, r.locality
FROM stg_driver_standings s
LEFT JOIN dim_races r ON r.series_id = s.series_id AND r.season = s.season AND r.round = s.round
