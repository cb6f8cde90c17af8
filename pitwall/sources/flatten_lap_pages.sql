-- One timing per weekend, lap and driver, from the latest landing.
-- needs:
SELECT series_id, season, round, circuit_id, lap_number, driver_id, position, time
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY series_id, season, round, lap_number, driver_id
        ORDER BY fetched_at DESC, circuit_id DESC, position DESC NULLS LAST, time DESC NULLS LAST) AS rn
    FROM lap_timings
) AS ranked
WHERE rn = 1
