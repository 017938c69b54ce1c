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
versions AS (SELECT DISTINCT ON (record_id, ingested_at) * FROM new_measurements),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) AS rn,
               count(*) OVER (PARTITION BY record_id) AS n_versions
        FROM versions)
    WHERE rn = 1),
d AS (
    SELECT l.record_id, l.ingested_at, l.n_versions,
           min((l.sepal_length_cm - c.sl) * (l.sepal_length_cm - c.sl)
             + (l.sepal_width_cm - c.sw) * (l.sepal_width_cm - c.sw)
             + (l.petal_length_cm - c.pl) * (l.petal_length_cm - c.pl)
             + (l.petal_width_cm - c.pw) * (l.petal_width_cm - c.pw)) AS sq_distance
    FROM latest l, c
    WHERE isfinite(l.sepal_length_cm) AND isfinite(l.sepal_width_cm)
      AND isfinite(l.petal_length_cm) AND isfinite(l.petal_width_cm)
    GROUP BY l.record_id, l.ingested_at, l.n_versions)
SELECT record_id, ingested_at, sq_distance, n_versions FROM d WHERE sq_distance > 4.0
