-- Non-finishes per driver and category.
-- needs: dnf_log
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, driver_code, dnf_category, CAST(count(*) AS BIGINT) AS dnf_count
FROM dnf_log GROUP BY series_id, season, constructor_id, driver_1_code, driver_2_code, driver_code, dnf_category
