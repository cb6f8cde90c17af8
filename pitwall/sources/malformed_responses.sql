-- Landed rows (repeats kept) that are not JSON, or lack the record container list.
-- needs:
SELECT feed, series_id, season, round, fetched_at, source_file,
       CASE WHEN NOT json_valid(body) THEN 'unparsable' ELSE 'no_record_path' END AS reason
FROM (
    SELECT 'schedule' AS feed, *, '$.MRData.RaceTable.Races' AS p FROM race_calendar
    UNION ALL SELECT 'qualifying', *, '$.MRData.RaceTable.Races' FROM qualifying_feed
    UNION ALL SELECT 'results', *, '$.MRData.RaceTable.Races' FROM race_result_feed
    UNION ALL SELECT 'sprint', *, '$.MRData.RaceTable.Races' FROM sprint_result_feed
    UNION ALL SELECT 'driverstandings', *, '$.MRData.StandingsTable.StandingsLists' FROM standings_feed
    UNION ALL SELECT 'pitstops', *, '$.MRData.RaceTable.Races' FROM pit_stop_feed
) AS landed
WHERE NOT json_valid(body)
   OR json_type(json_extract(body, p)) IS DISTINCT FROM 'ARRAY'
