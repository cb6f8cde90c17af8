-- Distinct driver identities in qualifying.
-- needs: stg_qualifying
SELECT DISTINCT driver_id, driver_code, driver_name FROM stg_qualifying WHERE driver_id IS NOT NULL
