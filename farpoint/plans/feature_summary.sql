-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
SELECT 'sepal_length_cm' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE sepal_length_cm IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(CAST(sepal_length_cm AS DOUBLE))) AS n_nan,
       count(*) FILTER (WHERE isinf(CAST(sepal_length_cm AS DOUBLE))) AS n_infinite,
       count(*) FILTER (WHERE isfinite(CAST(sepal_length_cm AS DOUBLE)) AND sepal_length_cm < 0) AS n_negative,
       min(CAST(sepal_length_cm AS DOUBLE)) FILTER (WHERE isfinite(CAST(sepal_length_cm AS DOUBLE))) AS min_value,
       max(CAST(sepal_length_cm AS DOUBLE)) FILTER (WHERE isfinite(CAST(sepal_length_cm AS DOUBLE))) AS max_value,
       avg(CAST(sepal_length_cm AS DOUBLE)) FILTER (WHERE isfinite(CAST(sepal_length_cm AS DOUBLE))) AS mean_value
FROM measurements
UNION ALL
SELECT 'sepal_width_cm' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE sepal_width_cm IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(CAST(sepal_width_cm AS DOUBLE))) AS n_nan,
       count(*) FILTER (WHERE isinf(CAST(sepal_width_cm AS DOUBLE))) AS n_infinite,
       count(*) FILTER (WHERE isfinite(CAST(sepal_width_cm AS DOUBLE)) AND sepal_width_cm < 0) AS n_negative,
       min(CAST(sepal_width_cm AS DOUBLE)) FILTER (WHERE isfinite(CAST(sepal_width_cm AS DOUBLE))) AS min_value,
       max(CAST(sepal_width_cm AS DOUBLE)) FILTER (WHERE isfinite(CAST(sepal_width_cm AS DOUBLE))) AS max_value,
       avg(CAST(sepal_width_cm AS DOUBLE)) FILTER (WHERE isfinite(CAST(sepal_width_cm AS DOUBLE))) AS mean_value
FROM measurements
UNION ALL
SELECT 'petal_length_cm' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE petal_length_cm IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(CAST(petal_length_cm AS DOUBLE))) AS n_nan,
       count(*) FILTER (WHERE isinf(CAST(petal_length_cm AS DOUBLE))) AS n_infinite,
       count(*) FILTER (WHERE isfinite(CAST(petal_length_cm AS DOUBLE)) AND petal_length_cm < 0) AS n_negative,
       min(CAST(petal_length_cm AS DOUBLE)) FILTER (WHERE isfinite(CAST(petal_length_cm AS DOUBLE))) AS min_value,
       max(CAST(petal_length_cm AS DOUBLE)) FILTER (WHERE isfinite(CAST(petal_length_cm AS DOUBLE))) AS max_value,
       avg(CAST(petal_length_cm AS DOUBLE)) FILTER (WHERE isfinite(CAST(petal_length_cm AS DOUBLE))) AS mean_value
FROM measurements
UNION ALL
SELECT 'petal_width_cm' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE petal_width_cm IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(CAST(petal_width_cm AS DOUBLE))) AS n_nan,
       count(*) FILTER (WHERE isinf(CAST(petal_width_cm AS DOUBLE))) AS n_infinite,
       count(*) FILTER (WHERE isfinite(CAST(petal_width_cm AS DOUBLE)) AND petal_width_cm < 0) AS n_negative,
       min(CAST(petal_width_cm AS DOUBLE)) FILTER (WHERE isfinite(CAST(petal_width_cm AS DOUBLE))) AS min_value,
       max(CAST(petal_width_cm AS DOUBLE)) FILTER (WHERE isfinite(CAST(petal_width_cm AS DOUBLE))) AS max_value,
       avg(CAST(petal_width_cm AS DOUBLE)) FILTER (WHERE isfinite(CAST(petal_width_cm AS DOUBLE))) AS mean_value
FROM measurements
UNION ALL
SELECT 'stem_count' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE stem_count IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(CAST(stem_count AS DOUBLE))) AS n_nan,
       count(*) FILTER (WHERE isinf(CAST(stem_count AS DOUBLE))) AS n_infinite,
       count(*) FILTER (WHERE isfinite(CAST(stem_count AS DOUBLE)) AND stem_count < 0) AS n_negative,
       min(CAST(stem_count AS DOUBLE)) FILTER (WHERE isfinite(CAST(stem_count AS DOUBLE))) AS min_value,
       max(CAST(stem_count AS DOUBLE)) FILTER (WHERE isfinite(CAST(stem_count AS DOUBLE))) AS max_value,
       avg(CAST(stem_count AS DOUBLE)) FILTER (WHERE isfinite(CAST(stem_count AS DOUBLE))) AS mean_value
FROM measurements
