-- Current feedback: latest version per property-month, normalized.
-- DuckDB SQL over the input tables registered under their names.
WITH
cfb0_all AS (SELECT DISTINCT * FROM feedback_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cfb0 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cfb0_all) WHERE rn = 1),
cfb0_j AS (SELECT *, CASE WHEN json_valid(trim(complaint_categories)) THEN trim(complaint_categories)
  WHEN json_valid(replace(trim(complaint_categories), '''', '"')) THEN replace(trim(complaint_categories), '''', '"') END AS _j FROM cfb0),
cfb0_p AS (SELECT * EXCLUDE (_j), CASE WHEN _j IS NOT NULL AND json_type(_j) = 'OBJECT'
  AND list_bool_and(list_transform(json_extract(_j, '$.*'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT'))) IS NOT FALSE
  THEN json(_j)::VARCHAR END AS cj FROM cfb0_j),
cfb AS (SELECT * FROM cfb0_p)
SELECT b.property_id, b.month, b.avg_rating, coalesce(b.cj, '{}') AS complaint_categories, nullif(b.summary_ai, '') AS summary_ai, a.created_at
FROM cfb b JOIN (SELECT property_id, month, min(received_at) AS created_at FROM cfb0_all GROUP BY ALL) a USING (property_id, month)
