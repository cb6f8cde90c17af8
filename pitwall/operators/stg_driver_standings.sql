-- Standings records of current responses; team is the first listed constructor.
-- needs: land_current_responses
SELECT series_id, season, round, driver_id, driver_code, driver_name, constructor_id,
       standings_position, cumulative_points, wins, _ingested_at
FROM (
    SELECT series_id, season, round, _ingested_at,
           e ->> '$.Driver.driverId' AS driver_id,
           e ->> '$.Driver.code' AS driver_code,
           (e ->> '$.Driver.givenName') || ' ' || (e ->> '$.Driver.familyName') AS driver_name,
           e ->> '$.Constructors[0].constructorId' AS constructor_id,
           TRY_CAST(e ->> '$.position' AS INTEGER) AS standings_position,
           TRY_CAST(e ->> '$.points' AS DOUBLE) AS cumulative_points,
           TRY_CAST(e ->> '$.wins' AS INTEGER) AS wins,
           row_number() OVER (PARTITION BY series_id, season, round, e ->> '$.Driver.driverId' ORDER BY i) AS rn
    FROM (
        SELECT series_id, season, round, fetched_at AS _ingested_at, i,
               json_extract(records, '$[' || i || ']') AS e
        FROM (SELECT *, unnest(range(CAST(n_records AS BIGINT))) AS i
              FROM land_current_responses WHERE feed = 'driverstandings') AS exploded
    ) AS recs
) AS typed
WHERE rn = 1 OR driver_id IS NULL
