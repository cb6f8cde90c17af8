-- Merged lap timings typed; lap time M:SS.mmm to seconds, other forms NULL.
-- needs:
SELECT series_id, season, round, lap_number, driver_id, position, time AS time_str,
       CASE WHEN regexp_full_match(time, '\d+:\d{2}\.\d{3}') THEN
           CAST(CAST(split_part(time, ':', 1) AS BIGINT) * 60000
                + CAST(split_part(split_part(time, ':', 2), '.', 1) AS BIGINT) * 1000
                + CAST(split_part(time, '.', 2) AS BIGINT) AS DOUBLE) / 1000 END AS lap_time_s,
       fetched_at AS _ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY series_id, season, round, lap_number, driver_id
        ORDER BY fetched_at DESC, circuit_id DESC, position DESC NULLS LAST, time DESC NULLS LAST) AS rn
    FROM lap_timings
) AS ranked
WHERE rn = 1
