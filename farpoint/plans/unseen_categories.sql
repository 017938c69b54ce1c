-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
SELECT species, count(*) AS n_rows, count(DISTINCT record_id) AS n_records
FROM new_measurements
WHERE species IS NOT NULL AND species NOT IN (SELECT species FROM measurements WHERE species IS NOT NULL)
GROUP BY species
