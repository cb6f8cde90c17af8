-- Series-seasons present in the qualifying mart.
-- needs: mart_qualifying_h2h
SELECT DISTINCT series_id, season FROM mart_qualifying_h2h
