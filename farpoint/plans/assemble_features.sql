-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
SELECT record_id, ingested_at,
       [sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm,
        CAST(stem_count AS DOUBLE), CAST(in_bloom AS DOUBLE)] AS features
FROM measurements
WHERE sepal_length_cm IS NOT NULL AND NOT isnan(sepal_length_cm)
  AND sepal_width_cm IS NOT NULL AND NOT isnan(sepal_width_cm)
  AND petal_length_cm IS NOT NULL AND NOT isnan(petal_length_cm)
  AND petal_width_cm IS NOT NULL AND NOT isnan(petal_width_cm)
  AND stem_count IS NOT NULL AND in_bloom IS NOT NULL
