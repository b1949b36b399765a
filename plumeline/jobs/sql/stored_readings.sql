-- The store's readings in the shape of typed ones.
SELECT source_id AS reading_id, * EXCLUDE (origin, source_id), NULL AS loaded_at
FROM upsert_air_quality
