-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
WITH t AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) AS rn
        FROM measurements)
    WHERE rn = 1 AND isfinite(sepal_length_cm) AND isfinite(sepal_width_cm)
      AND isfinite(petal_length_cm) AND isfinite(petal_width_cm)),
c AS (
    SELECT lower(regexp_replace(species, '^\s+|\s+$', '', 'g')) AS species_key, count(*) AS n,
           avg(sepal_length_cm) AS sl, avg(sepal_width_cm) AS sw,
           avg(petal_length_cm) AS pl, avg(petal_width_cm) AS pw
    FROM t WHERE species IS NOT NULL GROUP BY 1),
s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) AS rn
        FROM new_measurements)
    WHERE rn = 1 AND isfinite(sepal_length_cm) AND isfinite(sepal_width_cm)
      AND isfinite(petal_length_cm) AND isfinite(petal_width_cm)),
d AS (
    SELECT s.*, c.species_key AS nearest_key,
           (s.sepal_length_cm - c.sl) * (s.sepal_length_cm - c.sl)
         + (s.sepal_width_cm - c.sw) * (s.sepal_width_cm - c.sw)
         + (s.petal_length_cm - c.pl) * (s.petal_length_cm - c.pl)
         + (s.petal_width_cm - c.pw) * (s.petal_width_cm - c.pw) AS sq_distance
    FROM s, c),
best AS (
    SELECT * EXCLUDE (rk), sqrt(sq_distance) AS distance FROM (
        SELECT d.* EXCLUDE (rn), row_number() OVER (PARTITION BY record_id ORDER BY sq_distance, nearest_key) AS rk
        FROM d)
    WHERE rk = 1),
per_site AS (
    SELECT site_id, count(*) AS n_scored, count(*) FILTER (WHERE sq_distance > 4.0) AS n_anomalies
    FROM best GROUP BY site_id)
SELECT p.site_id, st.site_code, st.region, p.n_scored, p.n_anomalies, p.n_anomalies / p.n_scored AS anomaly_rate
FROM per_site p LEFT JOIN sites st ON p.site_id = st.site_id
