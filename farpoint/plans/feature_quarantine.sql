-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
WITH v AS (SELECT DISTINCT record_id, ingested_at, sepal_length_cm, sepal_width_cm, petal_length_cm,
                           petal_width_cm FROM measurements)
SELECT record_id, ingested_at,
  CASE WHEN sepal_length_cm IS NULL THEN 'sepal_length_cm:null'
       WHEN isnan(sepal_length_cm) THEN 'sepal_length_cm:nan'
       WHEN isinf(sepal_length_cm) THEN 'sepal_length_cm:infinite'
       WHEN sepal_width_cm IS NULL THEN 'sepal_width_cm:null'
       WHEN isnan(sepal_width_cm) THEN 'sepal_width_cm:nan'
       WHEN isinf(sepal_width_cm) THEN 'sepal_width_cm:infinite'
       WHEN petal_length_cm IS NULL THEN 'petal_length_cm:null'
       WHEN isnan(petal_length_cm) THEN 'petal_length_cm:nan'
       WHEN isinf(petal_length_cm) THEN 'petal_length_cm:infinite'
       WHEN petal_width_cm IS NULL THEN 'petal_width_cm:null'
       WHEN isnan(petal_width_cm) THEN 'petal_width_cm:nan'
       WHEN isinf(petal_width_cm) THEN 'petal_width_cm:infinite'
       ELSE 'valid' END AS status
FROM v
