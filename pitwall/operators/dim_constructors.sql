-- Distinct team identities in qualifying.
-- needs: stg_qualifying
SELECT DISTINCT constructor_id, constructor_name FROM stg_qualifying WHERE constructor_id IS NOT NULL
