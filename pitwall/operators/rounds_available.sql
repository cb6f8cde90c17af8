-- Rounds each pairing raced.
-- needs: mart_race_h2h
SELECT DISTINCT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label FROM mart_race_h2h
