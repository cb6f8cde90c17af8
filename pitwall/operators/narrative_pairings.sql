-- Distinct pairings of the scorecard.
-- needs: mart_season_summary
SELECT DISTINCT series_id, season, constructor_id, driver_1_code, driver_2_code FROM mart_season_summary
