-- Qualifying records of current responses; times M:SS.mmm to ms; best = last segment set.
-- needs: land_current_responses
SELECT series_id, season, round, driver_id, driver_code, driver_name, constructor_id, constructor_name,
       position, q1_ms, q2_ms, q3_ms, coalesce(q3_ms, q2_ms, q1_ms) AS best_time_ms, _ingested_at
FROM (
    SELECT series_id, season, round, i, _ingested_at,
           e ->> '$.Driver.driverId' AS driver_id,
           e ->> '$.Driver.code' AS driver_code,
           (e ->> '$.Driver.givenName') || ' ' || (e ->> '$.Driver.familyName') AS driver_name,
           e ->> '$.Constructor.constructorId' AS constructor_id,
           e ->> '$.Constructor.name' AS constructor_name,
           TRY_CAST(e ->> '$.position' AS INTEGER) AS position,
           CASE WHEN regexp_full_match(e ->> '$.Q1', '\d+:\d{2}\.\d{3}') THEN CAST(
               CAST(split_part(e ->> '$.Q1', ':', 1) AS BIGINT) * 60000
               + CAST(split_part(split_part(e ->> '$.Q1', ':', 2), '.', 1) AS BIGINT) * 1000
               + CAST(split_part(e ->> '$.Q1', '.', 2) AS BIGINT) AS INTEGER) END AS q1_ms,
           CASE WHEN regexp_full_match(e ->> '$.Q2', '\d+:\d{2}\.\d{3}') THEN CAST(
               CAST(split_part(e ->> '$.Q2', ':', 1) AS BIGINT) * 60000
               + CAST(split_part(split_part(e ->> '$.Q2', ':', 2), '.', 1) AS BIGINT) * 1000
               + CAST(split_part(e ->> '$.Q2', '.', 2) AS BIGINT) AS INTEGER) END AS q2_ms,
           CASE WHEN regexp_full_match(e ->> '$.Q3', '\d+:\d{2}\.\d{3}') THEN CAST(
               CAST(split_part(e ->> '$.Q3', ':', 1) AS BIGINT) * 60000
               + CAST(split_part(split_part(e ->> '$.Q3', ':', 2), '.', 1) AS BIGINT) * 1000
               + CAST(split_part(e ->> '$.Q3', '.', 2) AS BIGINT) AS INTEGER) END AS q3_ms,
           row_number() OVER (PARTITION BY series_id, season, round, e ->> '$.Driver.driverId' ORDER BY i) AS rn
    FROM (
        SELECT series_id, season, round, fetched_at AS _ingested_at, i,
               json_extract(records, '$[' || i || ']') AS e
        FROM (SELECT *, unnest(range(CAST(n_records AS BIGINT))) AS i
              FROM land_current_responses WHERE feed = 'qualifying') AS exploded
    ) AS recs
) AS typed
WHERE rn = 1 OR driver_id IS NULL
