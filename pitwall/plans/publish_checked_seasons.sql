-- Checks that fail in each series-season, and whether its marts may be published.
-- needs: stg_qualifying, stg_sprint_results, stg_results, stg_driver_standings, stg_laps, mart_qualifying_h2h, mart_pit_stop_h2h, mart_sprint_h2h, mart_season_summary, mart_race_h2h, mart_points_trajectory, mart_lap_pace, mart_lap_pace_summary, mart_season_narrative, dim_dnf_status
WITH failing AS (
    SELECT series_id, season, max(CAST(driver_id IS NULL AS INT)) + max(CAST(season IS NULL AS INT)) + max(CAST(round IS NULL AS INT)) AS n FROM stg_qualifying GROUP BY series_id, season
    UNION ALL
    SELECT series_id, season, max(CAST(driver_id IS NULL AS INT)) + max(CAST(season IS NULL AS INT)) + max(CAST(round IS NULL AS INT)) AS n FROM stg_sprint_results GROUP BY series_id, season
    UNION ALL
    SELECT series_id, season, max(CAST(driver_id IS NULL AS INT)) AS n FROM stg_results GROUP BY series_id, season
    UNION ALL
    SELECT series_id, season, max(CAST(driver_id IS NULL AS INT)) AS n FROM stg_driver_standings GROUP BY series_id, season
    UNION ALL
    SELECT series_id, season, max(CAST(driver_id IS NULL AS INT)) + max(CAST(lap_number IS NULL AS INT)) AS n FROM stg_laps GROUP BY series_id, season
    UNION ALL
    SELECT series_id, season, max(CAST(season IS NULL AS INT)) + max(CAST(constructor_id IS NULL AS INT)) AS n FROM mart_qualifying_h2h GROUP BY series_id, season
    UNION ALL
    SELECT series_id, season, max(CAST(season IS NULL AS INT)) + max(CAST(constructor_id IS NULL AS INT)) AS n FROM mart_pit_stop_h2h GROUP BY series_id, season
    UNION ALL
    SELECT series_id, season, max(CAST(season IS NULL AS INT)) + max(CAST(constructor_id IS NULL AS INT)) AS n FROM mart_sprint_h2h GROUP BY series_id, season
    UNION ALL
    SELECT series_id, season, max(CAST(season IS NULL AS INT)) + max(CAST(constructor_id IS NULL AS INT)) AS n FROM mart_season_summary GROUP BY series_id, season
    UNION ALL
    SELECT series_id, season, max(CAST(season IS NULL AS INT)) AS n FROM mart_race_h2h GROUP BY series_id, season
    UNION ALL
    SELECT series_id, season, max(CAST(driver_id IS NULL AS INT)) AS n FROM mart_points_trajectory GROUP BY series_id, season
    UNION ALL
    SELECT series_id, season, max(CAST(season IS NULL AS INT)) + max(CAST(driver_id IS NULL AS INT)) AS n FROM mart_lap_pace GROUP BY series_id, season
    UNION ALL
    SELECT series_id, season, max(CAST(season IS NULL AS INT)) + max(CAST(driver_id IS NULL AS INT)) AS n FROM mart_lap_pace_summary GROUP BY series_id, season
    UNION ALL
    SELECT series_id, season, max(CAST(season IS NULL AS INT)) + max(CAST(constructor_id IS NULL AS INT)) + max(CAST(driver_1_code IS NULL AS INT)) + max(CAST(driver_2_code IS NULL AS INT)) AS n FROM mart_season_narrative GROUP BY series_id, season
    UNION ALL
    SELECT DISTINCT series_id, season, 1 FROM (
        SELECT DISTINCT series_id, season, driver_id, driver_code, driver_name FROM stg_qualifying WHERE driver_id IS NOT NULL
    ) GROUP BY series_id, season, driver_id HAVING count(*) > 1
    UNION ALL
    SELECT DISTINCT series_id, season, 1 FROM (
        SELECT DISTINCT series_id, season, constructor_id, constructor_name FROM stg_qualifying WHERE constructor_id IS NOT NULL
    ) GROUP BY series_id, season, constructor_id HAVING count(*) > 1
),
statuses AS (
    SELECT CAST(count(*) > count(status) AS INT) + CAST(count(*) > count(DISTINCT status) + CAST(count(*) > count(status) AS INT) AS INT) AS n FROM dim_dnf_status
),
seasons AS (
    SELECT series_id, season FROM mart_qualifying_h2h
    UNION
    SELECT series_id, season FROM mart_race_h2h
    UNION
    SELECT series_id, season FROM mart_sprint_h2h
    UNION
    SELECT series_id, season FROM mart_pit_stop_h2h
    UNION
    SELECT series_id, season FROM mart_points_trajectory
    UNION
    SELECT series_id, season FROM mart_lap_pace
    UNION
    SELECT series_id, season FROM mart_lap_pace_summary
    UNION
    SELECT series_id, season FROM mart_season_summary
    UNION
    SELECT series_id, season FROM mart_season_narrative
)
SELECT series_id, season, CAST(coalesce(sum(failing.n), 0) + any_value(statuses.n) AS BIGINT) AS failed_checks,
    coalesce(sum(failing.n), 0) + any_value(statuses.n) = 0 AS published
FROM seasons LEFT JOIN failing USING (series_id, season) CROSS JOIN statuses
GROUP BY series_id, season
