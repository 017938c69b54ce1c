-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
WITH counts AS (SELECT species AS label, count(*) AS n FROM measurements WHERE species IS NOT NULL GROUP BY 1),
dict AS (SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS code FROM counts)
SELECT m.record_id, m.ingested_at, m.species, d.code AS species_index
FROM new_measurements m JOIN dict d ON m.species = d.label
