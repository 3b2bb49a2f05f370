-- Which exported month each dataset loads when 2026-01 is requested.
-- DuckDB SQL over the input tables registered under their names.
WITH p AS (
  SELECT DISTINCT regexp_extract(file_path, '^exports/([^/]+)/', 1) AS dataset,
    regexp_extract(file_path, 'period=([0-9]{4}-[0-9]{2})', 1) AS period
  FROM export_lines)
SELECT dataset, '2026-01' AS requested,
  CASE WHEN bool_or(period = '2026-01') THEN '2026-01' ELSE max(period) END AS chosen,
  CASE WHEN bool_or(period = '2026-01') THEN false ELSE true END AS fallback
FROM p WHERE dataset IN ('consolidated', 'feedbacks') AND period <> '' GROUP BY dataset
