-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
WITH
c1 AS (SELECT species AS label, count(*) AS n FROM measurements WHERE species IS NOT NULL GROUP BY 1),
d1 AS (SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS code FROM c1),
c2 AS (SELECT instrument AS label, count(*) AS n FROM measurements
       WHERE species IS NOT NULL AND instrument IS NOT NULL GROUP BY 1),
d2 AS (SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS code FROM c2),
c3 AS (SELECT soil AS label, count(*) AS n FROM measurements
       WHERE species IS NOT NULL AND instrument IS NOT NULL AND soil IS NOT NULL GROUP BY 1),
d3 AS (SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS code FROM c3)
SELECT m.record_id, m.ingested_at, d1.code AS species_index, d2.code AS instrument_index, d3.code AS soil_index
FROM new_measurements m
JOIN d1 ON m.species = d1.label
JOIN d2 ON m.instrument = d2.label
JOIN d3 ON m.soil = d3.label
