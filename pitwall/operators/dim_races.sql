-- Race weekends with a label 'R' + round padded/cut to two characters + ' ' + locality.
-- needs: stg_schedule
SELECT series_id, season, round, race_name, circuit_name, locality, country, race_date,
       'R' || lpad(CAST(round AS VARCHAR), 2, '0') || ' ' || locality AS round_label
FROM stg_schedule
