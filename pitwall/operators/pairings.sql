-- Picker value and label per team pairing.
-- needs: mart_race_h2h
SELECT DISTINCT series_id, season, constructor_id,
       driver_1_code || '|' || driver_2_code AS pairing_value,
       driver_1_code || ' vs ' || driver_2_code AS pairing_label
FROM mart_race_h2h
