-- Expected result in DuckDB SQL, over the same tables registered as views under their names.
SELECT record_id, scan_no, scanned_at, CAST(len(band_values) AS INTEGER) AS n_bands,
  CASE WHEN band_values IS NULL THEN 'null_list'
       WHEN len(band_values) <> 24 THEN 'wrong_length'
       WHEN list_bool_or(list_transform(band_values, lambda x: x IS NULL)) THEN 'null_value'
       WHEN list_bool_or(list_transform(band_values, lambda x: isnan(x))) THEN 'nan'
       ELSE 'valid' END AS status
FROM leaf_spectra
