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
k AS (SELECT t.*, lower(regexp_replace(species, '^\s+|\s+$', '', 'g')) AS species_key FROM t
      WHERE species IS NOT NULL),
d AS (
    SELECT k.species_key,
           (k.sepal_length_cm - c.sl) * (k.sepal_length_cm - c.sl)
         + (k.sepal_width_cm - c.sw) * (k.sepal_width_cm - c.sw)
         + (k.petal_length_cm - c.pl) * (k.petal_length_cm - c.pl)
         + (k.petal_width_cm - c.pw) * (k.petal_width_cm - c.pw) AS sq
    FROM k JOIN c ON k.species_key = c.species_key)
SELECT species_key, count(*) AS n, sum(sq) AS cost, sum(sq) / count(*) AS mean_sq_distance
FROM d GROUP BY species_key
