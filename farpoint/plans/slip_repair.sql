-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
WITH versions AS (
    SELECT 'measurements' AS source, record_id, ingested_at, species, sepal_length_cm AS sl, sepal_width_cm AS sw,
           petal_length_cm AS pl, petal_width_cm AS pw FROM measurements
    UNION ALL
    SELECT 'new_measurements', record_id, ingested_at, species, sepal_length_cm, sepal_width_cm,
           petal_length_cm, petal_width_cm FROM new_measurements),
t AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source, record_id ORDER BY ingested_at DESC) AS rn FROM versions)
    WHERE rn = 1 AND isfinite(sl) AND isfinite(sw) AND isfinite(pl) AND isfinite(pw)),
c AS (
    SELECT avg(sl) AS csl, avg(sw) AS csw, avg(pl) AS cpl, avg(pw) AS cpw
    FROM t WHERE source = 'measurements' AND species IS NOT NULL
    GROUP BY lower(regexp_replace(species, '^\s+|\s+$', '', 'g'))),
-- Place 0 is the row as stored, places 1 to 4 have one length changed.
x AS (
    SELECT source, record_id, place,
           CASE WHEN place <> 1 THEN sl WHEN sl < 0 THEN -sl ELSE sl / 10 END AS sl,
           CASE WHEN place <> 2 THEN sw WHEN sw < 0 THEN -sw ELSE sw / 10 END AS sw,
           CASE WHEN place <> 3 THEN pl WHEN pl < 0 THEN -pl ELSE pl / 10 END AS pl,
           CASE WHEN place <> 4 THEN pw WHEN pw < 0 THEN -pw ELSE pw / 10 END AS pw
    FROM t, range(5) AS places(place)),
d AS (
    SELECT source, record_id, place, least(sl, sw, pl, pw) < 0 AS negative,
           CASE place WHEN 1 THEN sl WHEN 2 THEN sw WHEN 3 THEN pl ELSE pw END AS value,
           min((sl - csl) * (sl - csl) + (sw - csw) * (sw - csw) + (pl - cpl) * (pl - cpl) + (pw - cpw) * (pw - cpw)) AS sq
    FROM x, c GROUP BY ALL),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source, record_id ORDER BY sq, place) AS rk
        FROM d WHERE place > 0 AND NOT negative AND sq <= 4.0)
    WHERE rk = 1)
SELECT d.source, d.record_id, d.sq AS sq_distance,
       CASE best.place WHEN 1 THEN 'sepal_length_cm' WHEN 2 THEN 'sepal_width_cm'
                       WHEN 3 THEN 'petal_length_cm' WHEN 4 THEN 'petal_width_cm' END AS feature,
       best.value AS repaired_value, best.sq AS repaired_sq_distance
FROM d LEFT JOIN best USING (source, record_id)
WHERE d.place = 0 AND (d.negative OR d.sq > 4.0)
