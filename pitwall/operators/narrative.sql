-- Newest stored recap per pairing (ties: larger prompt hash).
-- needs: mart_season_narrative
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, narrative_text, model_id, generated_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, season, constructor_id, driver_1_code, driver_2_code
                                 ORDER BY generated_at DESC, prompt_hash DESC) AS rn
    FROM mart_season_narrative
) AS ranked WHERE rn = 1
