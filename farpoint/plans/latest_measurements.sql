-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) AS rn FROM measurements)
WHERE rn = 1
