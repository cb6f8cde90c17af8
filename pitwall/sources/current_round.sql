-- Latest started round (race date minus two days on or before as_of) per as-of request.
-- needs: stg_schedule
SELECT r.request_id, r.series_id, CAST(year(r.as_of) AS INTEGER) AS season, CAST(max(s.round) AS INTEGER) AS round
FROM load_requests r
JOIN stg_schedule s
  ON s.series_id = r.series_id AND s.season = year(r.as_of)
 AND s.race_date - INTERVAL 2 DAY <= r.as_of
WHERE r.as_of IS NOT NULL AND s.round IS NOT NULL AND s.race_date IS NOT NULL
GROUP BY r.request_id, r.series_id, year(r.as_of)
