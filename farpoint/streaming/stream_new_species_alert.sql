-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
WITH unseen AS (
    SELECT * FROM new_measurements
    WHERE species IS NOT NULL AND species NOT IN (SELECT species FROM measurements WHERE species IS NOT NULL))
SELECT species, min(ingested_at) AS first_ingested_at,
       min(record_id) FILTER (WHERE ingested_at = first_at) AS first_record_id, count(*) AS n_rows
FROM (SELECT *, min(ingested_at) OVER (PARTITION BY species) AS first_at FROM unseen)
GROUP BY species
