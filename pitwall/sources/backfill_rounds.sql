-- Ranged requests expanded to rounds, flagged when a usable race result is landed.
-- needs:
SELECT q.request_id, q.series_id, q.season, CAST(q.round AS INTEGER) AS round, q.force,
       EXISTS (
           SELECT 1 FROM race_result_feed f
           WHERE f.series_id = q.series_id AND f.season = q.season AND f.round = q.round
             AND json_valid(f.body)
             AND json_array_length(json_extract(f.body, '$.MRData.RaceTable.Races[0].Results')) > 0
       ) AS loaded
FROM (
    SELECT request_id, series_id, season, force, unnest(range(round_from, round_to + 1)) AS round
    FROM load_requests
    WHERE season IS NOT NULL AND round_from IS NOT NULL AND round_to IS NOT NULL AND round_from <= round_to
) AS q
