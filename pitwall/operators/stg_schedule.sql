-- Calendar races of each series-season's current calendar; first element per round.
-- needs: land_current_responses
SELECT series_id, season, round, race_name, circuit_id, circuit_name, locality, country, race_date, is_sprint_round
FROM (
    SELECT series_id, season,
           TRY_CAST(e ->> '$.round' AS INTEGER) AS round,
           e ->> '$.raceName' AS race_name,
           e ->> '$.Circuit.circuitId' AS circuit_id,
           e ->> '$.Circuit.circuitName' AS circuit_name,
           e ->> '$.Circuit.Location.locality' AS locality,
           e ->> '$.Circuit.Location.country' AS country,
           TRY_CAST(e ->> '$.date' AS DATE) AS race_date,
           (e ->> '$.Sprint.date') IS NOT NULL AS is_sprint_round,
           row_number() OVER (PARTITION BY series_id, season, TRY_CAST(e ->> '$.round' AS INTEGER) ORDER BY i) AS rn
    FROM (
        SELECT series_id, season, i, json_extract(records, '$[' || i || ']') AS e
        FROM (SELECT *, unnest(range(CAST(n_records AS BIGINT))) AS i
              FROM land_current_responses WHERE feed = 'schedule') AS exploded
    ) AS recs
) AS typed
WHERE rn = 1 OR round IS NULL
