-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
WITH t AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) AS rn
        FROM measurements)
    WHERE rn = 1 AND isfinite(sepal_length_cm) AND isfinite(sepal_width_cm)
      AND isfinite(petal_length_cm) AND isfinite(petal_width_cm)),
k AS (
    SELECT record_id, lower(regexp_replace(species, '^\s+|\s+$', '', 'g')) AS label,
           sepal_length_cm AS x1, sepal_width_cm AS x2, petal_length_cm AS x3, petal_width_cm AS x4
    FROM t WHERE species IS NOT NULL),
g AS (
    SELECT label, count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3, avg(x4) AS m4,
           var_pop(x1) + var_pop(x2) + var_pop(x3) + var_pop(x4) AS v
    FROM k GROUP BY label),
d AS (
    SELECT k.record_id, k.label AS own, g.label AS other, g.n,
           (k.x1 - g.m1) * (k.x1 - g.m1) + (k.x2 - g.m2) * (k.x2 - g.m2)
         + (k.x3 - g.m3) * (k.x3 - g.m3) + (k.x4 - g.m4) * (k.x4 - g.m4) + g.v AS dd
    FROM k, g),
ab AS (
    SELECT record_id, own,
           max(CASE WHEN other = own THEN n END) AS n_own,
           max(CASE WHEN other = own AND n > 1 THEN dd * n / (n - 1) END) AS a,
           min(CASE WHEN other <> own THEN dd END) AS b,
           arg_min(CASE WHEN other <> own THEN other END, CASE WHEN other <> own THEN (dd, other) END) AS nearest_other
    FROM d GROUP BY record_id, own),
s AS (
    SELECT record_id, own, nearest_other,
           CASE WHEN n_own <= 1 THEN 0.0 WHEN a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
    FROM ab)
SELECT count(*) AS n_rows, CAST((SELECT count(*) FROM g) AS INTEGER) AS n_labels, avg(s) AS silhouette FROM s
