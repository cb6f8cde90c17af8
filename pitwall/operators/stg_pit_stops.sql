-- Pit stop records of current responses; duration SS.mmm or M:SS.mmm read as seconds.
-- needs: land_current_responses
SELECT series_id, season, round, driver_id, stop_number, lap_number, time_of_day, duration_str,
       CASE WHEN regexp_full_match(duration_str, '\d+\.\d{3}') THEN
                CAST(CAST(split_part(duration_str, '.', 1) AS BIGINT) * 1000
                     + CAST(split_part(duration_str, '.', 2) AS BIGINT) AS DOUBLE) / 1000
            WHEN regexp_full_match(duration_str, '\d+:\d{2}\.\d{3}') THEN
                CAST(CAST(split_part(duration_str, ':', 1) AS BIGINT) * 60000
                     + CAST(split_part(split_part(duration_str, ':', 2), '.', 1) AS BIGINT) * 1000
                     + CAST(split_part(duration_str, '.', 2) AS BIGINT) AS DOUBLE) / 1000
       END AS pit_duration_s,
       _ingested_at
FROM (
    SELECT series_id, season, round, _ingested_at,
           e ->> '$.driverId' AS driver_id,
           TRY_CAST(e ->> '$.stop' AS INTEGER) AS stop_number,
           TRY_CAST(e ->> '$.lap' AS INTEGER) AS lap_number,
           e ->> '$.time' AS time_of_day,
           e ->> '$.duration' AS duration_str,
           row_number() OVER (PARTITION BY series_id, season, round, e ->> '$.driverId', TRY_CAST(e ->> '$.stop' AS INTEGER) ORDER BY i) AS rn
    FROM (
        SELECT series_id, season, round, fetched_at AS _ingested_at, i,
               json_extract(records, '$[' || i || ']') AS e
        FROM (SELECT *, unnest(range(CAST(n_records AS BIGINT))) AS i
              FROM land_current_responses WHERE feed = 'pitstops') AS exploded
    ) AS recs
) AS typed
WHERE rn = 1 OR driver_id IS NULL OR stop_number IS NULL
