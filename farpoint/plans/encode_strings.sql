-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
WITH
c1 AS (SELECT specimen_tag AS label, count(*) AS n FROM measurements WHERE specimen_tag IS NOT NULL GROUP BY 1),
d1 AS (SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS code FROM c1),
c2 AS (SELECT species AS label, count(*) AS n FROM measurements WHERE species IS NOT NULL AND specimen_tag IS NOT NULL GROUP BY 1),
d2 AS (SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS code FROM c2),
c3 AS (SELECT collector AS label, count(*) AS n FROM measurements WHERE collector IS NOT NULL AND specimen_tag IS NOT NULL AND species IS NOT NULL GROUP BY 1),
d3 AS (SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS code FROM c3),
c4 AS (SELECT instrument AS label, count(*) AS n FROM measurements WHERE instrument IS NOT NULL AND specimen_tag IS NOT NULL AND species IS NOT NULL AND collector IS NOT NULL GROUP BY 1),
d4 AS (SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS code FROM c4),
c5 AS (SELECT soil AS label, count(*) AS n FROM measurements WHERE soil IS NOT NULL AND specimen_tag IS NOT NULL AND species IS NOT NULL AND collector IS NOT NULL AND instrument IS NOT NULL GROUP BY 1),
d5 AS (SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS code FROM c5),
c6 AS (SELECT notes AS label, count(*) AS n FROM measurements WHERE notes IS NOT NULL AND specimen_tag IS NOT NULL AND species IS NOT NULL AND collector IS NOT NULL AND instrument IS NOT NULL AND soil IS NOT NULL GROUP BY 1),
d6 AS (SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS code FROM c6)
SELECT m.record_id, m.site_id, m.measured_at, m.ingested_at, m.sepal_length_cm, m.sepal_width_cm,
       m.petal_length_cm, m.petal_width_cm, m.stem_count, m.in_bloom,
       d1.code AS specimen_tag_index, d2.code AS species_index, d3.code AS collector_index,
       d4.code AS instrument_index, d5.code AS soil_index, d6.code AS notes_index
FROM measurements m
JOIN d1 ON m.specimen_tag = d1.label
JOIN d2 ON m.species = d2.label
JOIN d3 ON m.collector = d3.label
JOIN d4 ON m.instrument = d4.label
JOIN d5 ON m.soil = d5.label
JOIN d6 ON m.notes = d6.label
