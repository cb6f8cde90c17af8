-- Two latest standings rows across both codes of each scorecard pairing.
-- needs: mart_season_summary, mart_points_trajectory
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, CAST(rnk AS INTEGER) AS rank, driver_code, cumulative_points
FROM (
    SELECT p.series_id, p.season, p.constructor_id, p.driver_1_code, p.driver_2_code,
           t.driver_code, t.cumulative_points,
           row_number() OVER (PARTITION BY p.series_id, p.season, p.constructor_id, p.driver_1_code, p.driver_2_code
                              ORDER BY t.round DESC, t.driver_code, t.driver_id) AS rnk
    FROM (SELECT DISTINCT series_id, season, constructor_id, driver_1_code, driver_2_code FROM mart_season_summary) p
    JOIN mart_points_trajectory t
      ON t.series_id = p.series_id AND t.season = p.season
     AND (t.driver_code = p.driver_1_code OR t.driver_code = p.driver_2_code)
) AS ranked
WHERE rnk <= 2
