-- Race sessions numbered per series and year by start time (undated last, then by key).
-- needs:
SELECT session_key, meeting_key, series_id, year, date_start,
       CAST(row_number() OVER (PARTITION BY series_id, year
                               ORDER BY date_start ASC NULLS LAST, session_key) AS INTEGER) AS derived_round
FROM (SELECT DISTINCT session_key, meeting_key, series_id, year, date_start
      FROM timing_sessions WHERE session_name = 'Race') AS races
