-- results records of current responses, typed; first listed record per driver.
-- needs: land_current_responses
SELECT series_id, season, round, driver_id, driver_code, driver_name, constructor_id, constructor_name,
       grid, finish_position, points, status, laps_completed, _ingested_at
FROM (
    SELECT series_id, season, round, _ingested_at,
           e ->> '$.Driver.driverId' AS driver_id,
           e ->> '$.Driver.code' AS driver_code,
           (e ->> '$.Driver.givenName') || ' ' || (e ->> '$.Driver.familyName') AS driver_name,
           e ->> '$.Constructor.constructorId' AS constructor_id,
           e ->> '$.Constructor.name' AS constructor_name,
           TRY_CAST(e ->> '$.grid' AS INTEGER) AS grid,
           TRY_CAST(e ->> '$.position' AS INTEGER) AS finish_position,
           TRY_CAST(e ->> '$.points' AS DOUBLE) AS points,
           e ->> '$.status' AS status,
           TRY_CAST(e ->> '$.laps' AS INTEGER) AS laps_completed,
           row_number() OVER (PARTITION BY series_id, season, round, e ->> '$.Driver.driverId' ORDER BY i) AS rn
    FROM (
        SELECT series_id, season, round, fetched_at AS _ingested_at, i,
               json_extract(records, '$[' || i || ']') AS e
        FROM (SELECT *, unnest(range(CAST(n_records AS BIGINT))) AS i
              FROM land_current_responses WHERE feed = 'results') AS exploded
    ) AS recs
) AS typed
WHERE rn = 1 OR driver_id IS NULL
