-- The recap cache as stored.
-- needs:
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, narrative_text, model_id, prompt_hash, generated_at
FROM recap_cache
