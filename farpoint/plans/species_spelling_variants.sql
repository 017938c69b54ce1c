-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
WITH s AS (
    SELECT lower(regexp_replace(species, '^\s+|\s+$', '', 'g')) AS species_key, species, count(*) AS n
    FROM measurements WHERE species IS NOT NULL GROUP BY 1, 2),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY species_key ORDER BY n DESC, species) AS rk,
           count(*) OVER (PARTITION BY species_key) AS n_spellings,
           sum(n) OVER (PARTITION BY species_key) AS n_rows
    FROM s)
SELECT species_key, n_spellings, CAST(n_rows AS BIGINT) AS n_rows, species AS main_spelling, n / n_rows AS main_share
FROM ranked WHERE rk = 1
