-- Status lookup as stored.
-- needs:
SELECT status, category FROM status_lookup
