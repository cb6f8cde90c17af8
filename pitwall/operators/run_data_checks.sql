-- All blocking checks with failure counts and a pass flag.
-- needs: check_not_null, dim_drivers, dim_constructors, dim_dnf_status
SELECT check_name, failures, failures = 0 AS passed
FROM (
    SELECT 'not_null:' || table_name || '.' || column_name AS check_name, failures FROM check_not_null
    UNION ALL
    SELECT 'unique:dim_drivers.driver_id', CAST(count(*) AS BIGINT)
    FROM (SELECT driver_id FROM dim_drivers GROUP BY driver_id HAVING count(*) > 1) AS d
    UNION ALL
    SELECT 'unique:dim_constructors.constructor_id', CAST(count(*) AS BIGINT)
    FROM (SELECT constructor_id FROM dim_constructors GROUP BY constructor_id HAVING count(*) > 1) AS d
    UNION ALL
    SELECT 'unique:dim_dnf_status.status', CAST(count(*) AS BIGINT)
    FROM (SELECT status FROM dim_dnf_status GROUP BY status HAVING count(*) > 1) AS d
) AS checks
