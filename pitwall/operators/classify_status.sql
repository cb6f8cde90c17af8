-- Race results with category by exact status text; unknown or NULL is finished.
-- needs: stg_results
SELECT r.series_id, r.season, r.round, r.driver_id, r.status, coalesce(s.category, 'finished') AS dnf_category
FROM stg_results r LEFT JOIN status_lookup s ON s.status = r.status
