-- Key values held by more than one row in the declared unique keys.
-- needs: dim_drivers, dim_constructors, dim_dnf_status
SELECT 'dim_drivers' AS table_name, coalesce(driver_id, 'NULL') AS key_value, CAST(count(*) AS BIGINT) AS n
FROM dim_drivers GROUP BY driver_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_constructors', coalesce(constructor_id, 'NULL'), count(*) FROM dim_constructors GROUP BY constructor_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_dnf_status', coalesce(status, 'NULL'), count(*) FROM dim_dnf_status GROUP BY status HAVING count(*) > 1
UNION ALL
SELECT 'recap_cache',
       coalesce(series_id, 'NULL') || '|' || coalesce(CAST(season AS VARCHAR), 'NULL') || '|' || coalesce(constructor_id, 'NULL')
       || '|' || coalesce(driver_1_code, 'NULL') || '|' || coalesce(driver_2_code, 'NULL'),
       count(*)
FROM recap_cache GROUP BY series_id, season, constructor_id, driver_1_code, driver_2_code HAVING count(*) > 1
