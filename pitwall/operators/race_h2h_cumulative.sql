-- Running race wins per side through each pairing's season.
-- needs: mart_race_h2h
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label, driver_code, driver_order,
       CAST(sum(w) OVER (PARTITION BY series_id, season, constructor_id, driver_1_code, driver_2_code, driver_order ORDER BY round, driver_1_id, driver_2_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_wins
FROM (
    SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label, driver_1_id, driver_2_id, driver_1_code AS driver_code, 1 AS driver_order,
           CASE WHEN race_winner_code = driver_1_code THEN 1 ELSE 0 END AS w FROM mart_race_h2h
    UNION ALL
    SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round, round_label, driver_1_id, driver_2_id, driver_2_code, 2,
           CASE WHEN race_winner_code = driver_2_code THEN 1 ELSE 0 END FROM mart_race_h2h
) AS sides
