-- Race rounds against comparable qualifying rounds, per pairing in either mart.
-- needs: mart_race_h2h, mart_qualifying_h2h
SELECT coalesce(r.series_id, q.series_id) AS series_id, coalesce(r.season, q.season) AS season,
       coalesce(r.constructor_id, q.constructor_id) AS constructor_id,
       CASE WHEN r.n IS NOT NULL THEN r.driver_1_code ELSE q.driver_1_code END AS driver_1_code,
       CASE WHEN r.n IS NOT NULL THEN r.driver_2_code ELSE q.driver_2_code END AS driver_2_code,
       CAST(coalesce(r.n, 0) AS BIGINT) AS total_race_rounds,
       CAST(coalesce(q.n, 0) AS BIGINT) AS quali_compared_rounds
FROM (SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, count(DISTINCT round) AS n FROM mart_race_h2h GROUP BY series_id, season, constructor_id, driver_1_code, driver_2_code) r
FULL OUTER JOIN (SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, count(*) FILTER (WHERE both_set_time) AS n FROM mart_qualifying_h2h GROUP BY series_id, season, constructor_id, driver_1_code, driver_2_code) q
  ON q.series_id = r.series_id AND q.season = r.season AND q.constructor_id = r.constructor_id
 AND q.driver_1_code IS NOT DISTINCT FROM r.driver_1_code AND q.driver_2_code IS NOT DISTINCT FROM r.driver_2_code
