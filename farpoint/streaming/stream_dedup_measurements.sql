-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
SELECT DISTINCT ON (record_id, ingested_at) * FROM measurements
