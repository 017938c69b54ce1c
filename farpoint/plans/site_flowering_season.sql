-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
WITH r AS (
    SELECT site_id, year(CAST(measured_at AS TIMESTAMP))::INT AS year, CAST(measured_at AS DATE) AS day, in_bloom
    FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) AS rn FROM measurements)
    WHERE rn = 1 AND measured_at IS NOT NULL AND in_bloom IS NOT NULL),
d AS (SELECT site_id, year, day, sum(CASE WHEN in_bloom THEN 1 ELSE -1 END) AS lead FROM r GROUP BY ALL),
t AS (SELECT *, sum(lead) OVER (PARTITION BY site_id, year ORDER BY day) AS total FROM d),
runs AS (
    SELECT a.site_id, a.year, a.day AS first_day, b.day AS last_day, b.total - a.total + a.lead AS ahead
    FROM t a JOIN t b ON a.site_id = b.site_id AND a.year = b.year AND a.day <= b.day),
s AS (
    SELECT * FROM runs WHERE ahead > 0
    QUALIFY row_number() OVER (PARTITION BY site_id, year ORDER BY ahead DESC, last_day - first_day, first_day) = 1)
SELECT site_id, year, count(*) AS n_rows, any_value(first_day) AS first_day, any_value(last_day) AS last_day,
       count(*) FILTER (in_bloom AND NOT coalesce(day BETWEEN first_day AND last_day, false)) AS n_bloom_outside,
       count(*) FILTER (NOT in_bloom AND coalesce(day BETWEEN first_day AND last_day, false)) AS n_bare_inside
FROM r LEFT JOIN s USING (site_id, year) GROUP BY site_id, year
