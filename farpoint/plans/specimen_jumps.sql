-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
WITH u AS (
    SELECT *, false AS is_new FROM measurements UNION ALL BY NAME SELECT *, true AS is_new FROM new_measurements),
r AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY is_new, record_id ORDER BY ingested_at DESC) AS rn FROM u)
    WHERE rn = 1 AND isfinite(sepal_length_cm) AND isfinite(sepal_width_cm) AND isfinite(petal_length_cm)
      AND isfinite(petal_width_cm) AND specimen_tag IS NOT NULL AND measured_at IS NOT NULL),
k AS (SELECT *, lower(regexp_replace(species, '^\s+|\s+$', '', 'g')) AS species_key FROM r),
p AS (
    SELECT a.record_id, b.record_id AS previous_record_id, a.specimen_tag,
           (epoch_us(a.measured_at) - epoch_us(b.measured_at)) / 86400000000.0 AS days_between,
           round((a.sepal_length_cm - b.sepal_length_cm) * (a.sepal_length_cm - b.sepal_length_cm)
               + (a.sepal_width_cm - b.sepal_width_cm) * (a.sepal_width_cm - b.sepal_width_cm)
               + (a.petal_length_cm - b.petal_length_cm) * (a.petal_length_cm - b.petal_length_cm)
               + (a.petal_width_cm - b.petal_width_cm) * (a.petal_width_cm - b.petal_width_cm), 6) AS sq_distance,
           a.species_key = b.species_key AS same_species,
           row_number() OVER (PARTITION BY a.record_id ORDER BY b.measured_at DESC, b.record_id DESC) AS rk
    FROM k a JOIN k b ON a.specimen_tag = b.specimen_tag AND b.measured_at < a.measured_at
    WHERE a.is_new)
SELECT record_id, previous_record_id, specimen_tag, days_between, sq_distance, same_species
FROM p WHERE rk = 1 AND sq_distance > 4
