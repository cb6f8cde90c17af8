-- Current response per feed and weekend: latest usable (valid JSON, non-empty record list).
-- needs:
SELECT feed, series_id, season, round, fetched_at, source_file, CAST(n AS INTEGER) AS n_records, records
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY feed, series_id, season, round
        ORDER BY fetched_at DESC, source_file DESC, records DESC) AS rn
    FROM (
        SELECT *, json_array_length(records) AS n
        FROM (
            SELECT 'schedule' AS feed, series_id, season, round, fetched_at, source_file,
                   CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.MRData.RaceTable.Races') AS VARCHAR) END AS records
            FROM race_calendar
            UNION ALL
            SELECT 'qualifying', series_id, season, round, fetched_at, source_file,
                   CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.MRData.RaceTable.Races[0].QualifyingResults') AS VARCHAR) END
            FROM qualifying_feed
            UNION ALL
            SELECT 'results', series_id, season, round, fetched_at, source_file,
                   CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.MRData.RaceTable.Races[0].Results') AS VARCHAR) END
            FROM race_result_feed
            UNION ALL
            SELECT 'sprint', series_id, season, round, fetched_at, source_file,
                   CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.MRData.RaceTable.Races[0].SprintResults') AS VARCHAR) END
            FROM sprint_result_feed
            UNION ALL
            SELECT 'driverstandings', series_id, season, round, fetched_at, source_file,
                   CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.MRData.StandingsTable.StandingsLists[0].DriverStandings') AS VARCHAR) END
            FROM standings_feed
            UNION ALL
            SELECT 'pitstops', series_id, season, round, fetched_at, source_file,
                   CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.MRData.RaceTable.Races[0].PitStops') AS VARCHAR) END
            FROM pit_stop_feed
        ) AS examined
    ) AS measured
    WHERE n > 0
) AS ranked
WHERE rn = 1
