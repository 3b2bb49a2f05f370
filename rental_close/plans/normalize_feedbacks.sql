-- Every feedback record normalized for loading.
-- DuckDB SQL over the input tables registered under their names.
WITH
d AS (SELECT DISTINCT * FROM feedback_feed),
d_j AS (SELECT *, CASE WHEN json_valid(trim(complaint_categories)) THEN trim(complaint_categories)
  WHEN json_valid(replace(trim(complaint_categories), '''', '"')) THEN replace(trim(complaint_categories), '''', '"') END AS _j FROM d),
d_p AS (SELECT * EXCLUDE (_j), CASE WHEN _j IS NOT NULL AND json_type(_j) = 'OBJECT'
  AND list_bool_and(list_transform(json_extract(_j, '$.*'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT'))) IS NOT FALSE
  THEN json(_j)::VARCHAR END AS cj FROM d_j)
SELECT record_id, property_id, month, avg_rating, coalesce(cj, '{}') AS complaint_categories, nullif(summary_ai, '') AS summary_ai FROM d_p
