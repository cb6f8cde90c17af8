-- Teams per series-season in the qualifying mart.
-- needs: mart_qualifying_h2h
SELECT DISTINCT series_id, season, constructor_id, constructor_name FROM mart_qualifying_h2h
