-- race teammate pairs: lower finish wins, else more laps, else TIE; places = finish - grid.
-- needs: stg_results, dim_races
SELECT a.series_id, a.season, a.round, a.constructor_id, a.constructor_name,
       a.driver_id AS driver_1_id, a.driver_code AS driver_1_code, a.driver_name AS driver_1_name,
       b.driver_id AS driver_2_id, b.driver_code AS driver_2_code, b.driver_name AS driver_2_name,
       a.grid AS driver_1_grid, a.finish_position AS driver_1_finish, a.points AS driver_1_points,
       a.status AS driver_1_status, coalesce(sa.category, 'finished') AS driver_1_dnf_category,
       a.laps_completed AS driver_1_laps,
       b.grid AS driver_2_grid, b.finish_position AS driver_2_finish, b.points AS driver_2_points,
       b.status AS driver_2_status, coalesce(sb.category, 'finished') AS driver_2_dnf_category,
       b.laps_completed AS driver_2_laps,
       r.round_label, r.locality,
       CASE WHEN a.finish_position IS NOT NULL AND b.finish_position IS NOT NULL AND a.finish_position <> b.finish_position
                THEN CASE WHEN a.finish_position < b.finish_position THEN a.driver_code ELSE b.driver_code END
            WHEN a.laps_completed IS NOT NULL AND b.laps_completed IS NOT NULL AND a.laps_completed <> b.laps_completed
                THEN CASE WHEN a.laps_completed > b.laps_completed THEN a.driver_code ELSE b.driver_code END
            ELSE 'TIE' END AS race_winner_code,
       a.finish_position - a.grid AS driver_1_places_gained,
       b.finish_position - b.grid AS driver_2_places_gained
FROM stg_results a
JOIN stg_results b
  ON a.series_id = b.series_id AND a.season = b.season AND a.round = b.round
 AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
LEFT JOIN status_lookup sa ON sa.status = a.status
LEFT JOIN status_lookup sb ON sb.status = b.status
LEFT JOIN dim_races r ON r.series_id = a.series_id AND r.season = a.season AND r.round = a.round
