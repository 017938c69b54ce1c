-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
WITH v AS (
    SELECT DISTINCT ON (record_id, ingested_at) * FROM measurements
    WHERE isfinite(sepal_length_cm) AND isfinite(sepal_width_cm)
      AND isfinite(petal_length_cm) AND isfinite(petal_width_cm) AND measured_at IS NOT NULL)
SELECT site_id, CAST(timezone('UTC', measured_at) AS DATE) AS day, count(*) AS n,
       avg(sepal_length_cm) AS mean_sepal_length_cm, avg(sepal_width_cm) AS mean_sepal_width_cm,
       avg(petal_length_cm) AS mean_petal_length_cm, avg(petal_width_cm) AS mean_petal_width_cm
FROM v GROUP BY 1, 2
