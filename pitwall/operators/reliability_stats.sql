-- Non-finishes, mechanical failures and reliability percent per side.
-- needs: mart_race_h2h
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, driver_1_code AS d1_code, driver_2_code AS d2_code, total_rounds, d1_dnfs, d2_dnfs,
       CAST(floor((2 * 100 * (total_rounds - d1_dnfs) + total_rounds) / (2 * total_rounds)) AS DOUBLE) AS d1_reliability_pct,
       CAST(floor((2 * 100 * (total_rounds - d2_dnfs) + total_rounds) / (2 * total_rounds)) AS DOUBLE) AS d2_reliability_pct,
       d1_mechanical, d2_mechanical
FROM (
    SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, CAST(count(*) AS BIGINT) AS total_rounds,
           CAST(count(*) FILTER (WHERE driver_1_dnf_category <> 'finished') AS BIGINT) AS d1_dnfs,
           CAST(count(*) FILTER (WHERE driver_2_dnf_category <> 'finished') AS BIGINT) AS d2_dnfs,
           CAST(count(*) FILTER (WHERE driver_1_dnf_category = 'mechanical') AS BIGINT) AS d1_mechanical,
           CAST(count(*) FILTER (WHERE driver_2_dnf_category = 'mechanical') AS BIGINT) AS d2_mechanical
    FROM mart_race_h2h GROUP BY series_id, season, constructor_id, driver_1_code, driver_2_code
) AS a
