-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
WITH
tp AS (
    SELECT 'species' AS column_name, species AS label FROM measurements WHERE species IS NOT NULL
    UNION ALL SELECT 'instrument', instrument FROM measurements WHERE instrument IS NOT NULL
    UNION ALL SELECT 'soil', soil FROM measurements WHERE soil IS NOT NULL),
sp AS (
    SELECT 'species' AS column_name, species AS label FROM new_measurements WHERE species IS NOT NULL
    UNION ALL SELECT 'instrument', instrument FROM new_measurements WHERE instrument IS NOT NULL
    UNION ALL SELECT 'soil', soil FROM new_measurements WHERE soil IS NOT NULL),
tc AS (SELECT column_name, label, count(*) AS n FROM tp GROUP BY 1, 2),
sc AS (SELECT column_name, label, count(*) AS n FROM sp GROUP BY 1, 2),
td AS (SELECT column_name, label,
              CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, label) - 1 AS DOUBLE) AS code FROM tc),
sd AS (SELECT column_name, label,
              CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, label) - 1 AS DOUBLE) AS code FROM sc)
SELECT coalesce(td.column_name, sd.column_name) AS column_name, coalesce(td.label, sd.label) AS label,
       td.code AS train_code, sd.code AS score_code,
       NOT coalesce(td.code = sd.code, false) AS changed
FROM td FULL OUTER JOIN sd ON td.column_name = sd.column_name AND td.label = sd.label
