-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
SELECT record_id, count(*) AS n_rows, count(DISTINCT ingested_at) AS n_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       (count(DISTINCT coalesce(CAST(sepal_length_cm AS VARCHAR), 'null')) > 1
        OR count(DISTINCT coalesce(CAST(sepal_width_cm AS VARCHAR), 'null')) > 1
        OR count(DISTINCT coalesce(CAST(petal_length_cm AS VARCHAR), 'null')) > 1
        OR count(DISTINCT coalesce(CAST(petal_width_cm AS VARCHAR), 'null')) > 1) AS changed
FROM measurements GROUP BY record_id HAVING count(*) > 1
