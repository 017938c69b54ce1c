-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
WITH t AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) AS rn
        FROM measurements)
    WHERE rn = 1 AND isfinite(sepal_length_cm) AND isfinite(sepal_width_cm)
      AND isfinite(petal_length_cm) AND isfinite(petal_width_cm)),
c AS (
    SELECT lower(regexp_replace(species, '^\s+|\s+$', '', 'g')) AS species_key, count(*) AS n,
           avg(sepal_length_cm) AS sl, avg(sepal_width_cm) AS sw,
           avg(petal_length_cm) AS pl, avg(petal_width_cm) AS pw
    FROM t WHERE species IS NOT NULL GROUP BY 1),
v AS (
    SELECT DISTINCT ON (record_id, ingested_at) * FROM new_measurements
    WHERE isfinite(sepal_length_cm) AND isfinite(sepal_width_cm)
      AND isfinite(petal_length_cm) AND isfinite(petal_width_cm)),
d AS (
    SELECT v.*, c.species_key AS nearest_key,
           (v.sepal_length_cm - c.sl) * (v.sepal_length_cm - c.sl)
         + (v.sepal_width_cm - c.sw) * (v.sepal_width_cm - c.sw)
         + (v.petal_length_cm - c.pl) * (v.petal_length_cm - c.pl)
         + (v.petal_width_cm - c.pw) * (v.petal_width_cm - c.pw) AS sq_distance
    FROM v, c),
best AS (
    SELECT * FROM (
        SELECT d.*, row_number() OVER (PARTITION BY record_id, ingested_at ORDER BY sq_distance, nearest_key) AS rk
        FROM d)
    WHERE rk = 1)
SELECT date_trunc('hour', timezone('UTC', measured_at)) AS window_start, count(*) AS n_scored,
       count(*) FILTER (WHERE sq_distance > 4.0) AS n_anomalies
FROM best WHERE measured_at IS NOT NULL GROUP BY 1
