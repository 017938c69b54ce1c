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
s AS (
    SELECT specimen_tag, measured_at, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm FROM t
    UNION ALL
    SELECT specimen_tag, measured_at, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) AS rn
        FROM new_measurements)
    WHERE rn = 1 AND isfinite(sepal_length_cm) AND isfinite(sepal_width_cm)
      AND isfinite(petal_length_cm) AND isfinite(petal_width_cm)),
f AS (
    SELECT specimen_tag, measured_at, NOT EXISTS (
        SELECT 1 FROM c WHERE (s.sepal_length_cm - c.sl) * (s.sepal_length_cm - c.sl)
                            + (s.sepal_width_cm - c.sw) * (s.sepal_width_cm - c.sw)
                            + (s.petal_length_cm - c.pl) * (s.petal_length_cm - c.pl)
                            + (s.petal_width_cm - c.pw) * (s.petal_width_cm - c.pw) <= 4.0) AS flagged
    FROM s WHERE specimen_tag IS NOT NULL AND measured_at IS NOT NULL),
g AS (SELECT specimen_tag, min(measured_at) AS first_flagged_at FROM f WHERE flagged GROUP BY 1)
SELECT specimen_tag, first_flagged_at, count(*) AS n_later, count(*) FILTER (WHERE flagged) AS n_later_flagged,
       count(*) FILTER (WHERE flagged) / count(*) AS repeat_rate
FROM f JOIN g USING (specimen_tag) WHERE measured_at > first_flagged_at GROUP BY 1, 2
