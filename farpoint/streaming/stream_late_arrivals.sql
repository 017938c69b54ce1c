-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
SELECT record_id, site_id, measured_at, ingested_at, lag_days FROM (
    SELECT DISTINCT ON (record_id, ingested_at) record_id, site_id, measured_at, ingested_at,
           (epoch_us(ingested_at) - epoch_us(measured_at)) / 86400000000.0 AS lag_days
    FROM measurements WHERE measured_at IS NOT NULL)
WHERE lag_days > 7.0
