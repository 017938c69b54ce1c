-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
WITH pairs AS (
    SELECT 'species' AS column_name, species AS label FROM measurements WHERE species IS NOT NULL
    UNION ALL SELECT 'instrument', instrument FROM measurements WHERE instrument IS NOT NULL
    UNION ALL SELECT 'soil', soil FROM measurements WHERE soil IS NOT NULL
    UNION ALL SELECT 'collector', collector FROM measurements WHERE collector IS NOT NULL),
counts AS (SELECT column_name, label, count(*) AS n FROM pairs GROUP BY 1, 2)
SELECT column_name, label,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, label) - 1 AS DOUBLE) AS code, n
FROM counts
