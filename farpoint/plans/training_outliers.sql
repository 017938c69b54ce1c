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
d AS (
    SELECT t.record_id, t.site_id, c.species_key AS nearest_key,
           (t.sepal_length_cm - c.sl) * (t.sepal_length_cm - c.sl)
         + (t.sepal_width_cm - c.sw) * (t.sepal_width_cm - c.sw)
         + (t.petal_length_cm - c.pl) * (t.petal_length_cm - c.pl)
         + (t.petal_width_cm - c.pw) * (t.petal_width_cm - c.pw) AS sq_distance
    FROM t, c),
best AS (
    SELECT * FROM (
        SELECT d.*, row_number() OVER (PARTITION BY record_id ORDER BY sq_distance, nearest_key) AS rk FROM d)
    WHERE rk = 1)
SELECT record_id, site_id, sq_distance, nearest_key FROM best WHERE sq_distance > 4.0
