-- Season scorecard per pairing: four head-to-head aggregates joined null-safely, seven verdicts.
-- needs: mart_qualifying_h2h, mart_race_h2h, mart_pit_stop_h2h, mart_sprint_h2h
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code,
       d1_quali_wins, d1_race_wins, d1_total_points, d1_dnfs, d1_avg_pit, d1_sprint_wins, d1_sprint_points, d1_sprint_quali_wins,
       d2_quali_wins, d2_race_wins, d2_total_points, d2_dnfs, d2_avg_pit, d2_sprint_wins, d2_sprint_points, d2_sprint_quali_wins,
       total_rounds, sprint_rounds,
       CASE WHEN d1_quali_wins > d2_quali_wins THEN driver_1_code WHEN d2_quali_wins > d1_quali_wins THEN driver_2_code ELSE 'TIE' END AS quali_verdict,
       CASE WHEN d1_race_wins > d2_race_wins THEN driver_1_code WHEN d2_race_wins > d1_race_wins THEN driver_2_code ELSE 'TIE' END AS race_verdict,
       CASE WHEN d1_total_points > d2_total_points THEN driver_1_code WHEN d2_total_points > d1_total_points THEN driver_2_code ELSE 'TIE' END AS points_verdict,
       CASE WHEN d1_dnfs < d2_dnfs THEN driver_1_code WHEN d2_dnfs < d1_dnfs THEN driver_2_code ELSE 'TIE' END AS reliability_verdict,
       CASE WHEN d1_avg_pit > 0 AND d2_avg_pit > 0 THEN
            CASE WHEN d1_avg_pit < d2_avg_pit THEN driver_1_code WHEN d2_avg_pit < d1_avg_pit THEN driver_2_code ELSE 'TIE' END
            ELSE 'TIE' END AS pit_verdict,
       CASE WHEN d1_sprint_wins > d2_sprint_wins THEN driver_1_code WHEN d2_sprint_wins > d1_sprint_wins THEN driver_2_code ELSE 'TIE' END AS sprint_race_verdict,
       CASE WHEN d1_sprint_quali_wins > d2_sprint_quali_wins THEN driver_1_code WHEN d2_sprint_quali_wins > d1_sprint_quali_wins THEN driver_2_code ELSE 'TIE' END AS sprint_quali_verdict
FROM (
    SELECT r.series_id, r.season, r.constructor_id, r.driver_1_code, r.driver_2_code,
           CAST(coalesce(q.d1_quali_wins, 0) AS BIGINT) AS d1_quali_wins, r.d1_race_wins,
           coalesce(r.d1_total_points, 0.0) AS d1_total_points, r.d1_dnfs,
           coalesce(p.d1_avg_pit, 0.0) AS d1_avg_pit,
           CAST(coalesce(s.d1_sprint_wins, 0) AS BIGINT) AS d1_sprint_wins, coalesce(s.d1_sprint_points, 0.0) AS d1_sprint_points,
           CAST(coalesce(s.d1_sprint_quali_wins, 0) AS BIGINT) AS d1_sprint_quali_wins,
           CAST(coalesce(q.d2_quali_wins, 0) AS BIGINT) AS d2_quali_wins, r.d2_race_wins,
           coalesce(r.d2_total_points, 0.0) AS d2_total_points, r.d2_dnfs,
           coalesce(p.d2_avg_pit, 0.0) AS d2_avg_pit,
           CAST(coalesce(s.d2_sprint_wins, 0) AS BIGINT) AS d2_sprint_wins, coalesce(s.d2_sprint_points, 0.0) AS d2_sprint_points,
           CAST(coalesce(s.d2_sprint_quali_wins, 0) AS BIGINT) AS d2_sprint_quali_wins,
           r.total_rounds, CAST(coalesce(s.sprint_rounds, 0) AS BIGINT) AS sprint_rounds
    FROM (
        SELECT series_id, season, constructor_id, driver_1_code, driver_2_code,
               CAST(count(*) FILTER (WHERE race_winner_code = driver_1_code) AS BIGINT) AS d1_race_wins,
               CAST(count(*) FILTER (WHERE race_winner_code = driver_2_code) AS BIGINT) AS d2_race_wins,
               sum(driver_1_points) AS d1_total_points, sum(driver_2_points) AS d2_total_points,
               CAST(count(*) AS BIGINT) AS total_rounds,
               CAST(count(*) FILTER (WHERE driver_1_dnf_category <> 'finished') AS BIGINT) AS d1_dnfs,
               CAST(count(*) FILTER (WHERE driver_2_dnf_category <> 'finished') AS BIGINT) AS d2_dnfs
        FROM mart_race_h2h GROUP BY ALL
    ) r
    LEFT JOIN (
        SELECT series_id, season, constructor_id, driver_1_code, driver_2_code,
               count(*) FILTER (WHERE faster_driver_code = driver_1_code) AS d1_quali_wins,
               count(*) FILTER (WHERE faster_driver_code = driver_2_code) AS d2_quali_wins
        FROM mart_qualifying_h2h WHERE both_set_time GROUP BY ALL
    ) q ON q.series_id = r.series_id AND q.season = r.season AND q.constructor_id = r.constructor_id
       AND q.driver_1_code IS NOT DISTINCT FROM r.driver_1_code AND q.driver_2_code IS NOT DISTINCT FROM r.driver_2_code
    LEFT JOIN (
        SELECT series_id, season, constructor_id, driver_1_code, driver_2_code,
               CAST(floor((2 * sum(CAST(round(driver_1_pit_duration_s * 1000) AS BIGINT)) + 10 * count(*)) / (20 * count(*))) AS DOUBLE) / 100 AS d1_avg_pit,
               CAST(floor((2 * sum(CAST(round(driver_2_pit_duration_s * 1000) AS BIGINT)) + 10 * count(*)) / (20 * count(*))) AS DOUBLE) / 100 AS d2_avg_pit
        FROM mart_pit_stop_h2h GROUP BY ALL
    ) p ON p.series_id = r.series_id AND p.season = r.season AND p.constructor_id = r.constructor_id
       AND p.driver_1_code IS NOT DISTINCT FROM r.driver_1_code AND p.driver_2_code IS NOT DISTINCT FROM r.driver_2_code
    LEFT JOIN (
        SELECT series_id, season, constructor_id, driver_1_code, driver_2_code,
               count(*) FILTER (WHERE sprint_winner_code = driver_1_code) AS d1_sprint_wins,
               count(*) FILTER (WHERE sprint_winner_code = driver_2_code) AS d2_sprint_wins,
               sum(driver_1_points) AS d1_sprint_points, sum(driver_2_points) AS d2_sprint_points,
               count(*) FILTER (WHERE driver_1_grid < driver_2_grid) AS d1_sprint_quali_wins,
               count(*) FILTER (WHERE driver_2_grid < driver_1_grid) AS d2_sprint_quali_wins,
               count(*) AS sprint_rounds
        FROM mart_sprint_h2h GROUP BY ALL
    ) s ON s.series_id = r.series_id AND s.season = r.season AND s.constructor_id = r.constructor_id
       AND s.driver_1_code IS NOT DISTINCT FROM r.driver_1_code AND s.driver_2_code IS NOT DISTINCT FROM r.driver_2_code
) AS t
