-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
WITH t AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) AS rn FROM measurements)
    WHERE rn = 1 AND isfinite(sepal_length_cm) AND isfinite(sepal_width_cm)
      AND isfinite(petal_length_cm) AND isfinite(petal_width_cm)),
c AS (
    SELECT lower(regexp_replace(species, '^\s+|\s+$', '', 'g')) AS nearest_key, avg(sepal_length_cm) AS sl,
           avg(sepal_width_cm) AS sw, avg(petal_length_cm) AS pl, avg(petal_width_cm) AS pw
    FROM t WHERE species IS NOT NULL GROUP BY 1),
s AS (
    SELECT record_id,
           CASE WHEN isfinite(sepal_length_cm) THEN sepal_length_cm END AS a,
           CASE WHEN isfinite(sepal_width_cm) THEN sepal_width_cm END AS b,
           CASE WHEN isfinite(petal_length_cm) THEN petal_length_cm END AS d,
           CASE WHEN isfinite(petal_width_cm) THEN petal_width_cm END AS e
    FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) AS rn FROM new_measurements)
    WHERE rn = 1),
d AS (
    SELECT record_id, ((a IS NULL)::INT + (b IS NULL)::INT + (d IS NULL)::INT + (e IS NULL)::INT)::INT AS n_unknown, nearest_key,
           coalesce((a - sl) * (a - sl), 0) + coalesce((b - sw) * (b - sw), 0)
         + coalesce((d - pl) * (d - pl), 0) + coalesce((e - pw) * (e - pw), 0) AS sq_distance,
           coalesce(a, sl) AS sepal_length_cm, coalesce(b, sw) AS sepal_width_cm,
           coalesce(d, pl) AS petal_length_cm, coalesce(e, pw) AS petal_width_cm
    FROM s, c)
SELECT record_id, n_unknown, nearest_key, sq_distance, sq_distance > 4 AS certain,
       sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm
FROM d WHERE n_unknown BETWEEN 1 AND 3
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sq_distance, nearest_key) = 1
