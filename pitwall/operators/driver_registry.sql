-- The most frequent name and code of every driver id, and the other spellings of the name.
-- needs: stg_qualifying, stg_results, stg_sprint_results, stg_driver_standings
WITH seen AS (
    SELECT driver_id, driver_code, driver_name FROM stg_qualifying
    UNION ALL SELECT driver_id, driver_code, driver_name FROM stg_results
    UNION ALL SELECT driver_id, driver_code, driver_name FROM stg_sprint_results
    UNION ALL SELECT driver_id, driver_code, driver_name FROM stg_driver_standings
),
names AS (
    SELECT driver_id, trim(driver_name) AS driver_name,
        row_number() OVER (PARTITION BY driver_id ORDER BY count(*) DESC, trim(driver_name)) AS place
    FROM seen WHERE driver_name IS NOT NULL GROUP BY driver_id, trim(driver_name)
),
codes AS (
    SELECT driver_id, driver_code, row_number() OVER (PARTITION BY driver_id ORDER BY count(*) DESC, driver_code) AS place
    FROM seen WHERE driver_code IS NOT NULL GROUP BY driver_id, driver_code
)
SELECT s.driver_id, any_value(n.driver_name) AS driver_name, any_value(c.driver_code) AS driver_code,
    coalesce(list_sort(list(DISTINCT s.driver_name) FILTER (s.driver_name <> n.driver_name)), []) AS other_names
FROM seen AS s
LEFT JOIN names AS n ON n.driver_id = s.driver_id AND n.place = 1
LEFT JOIN codes AS c ON c.driver_id = s.driver_id AND c.place = 1
WHERE s.driver_id IS NOT NULL
GROUP BY s.driver_id
