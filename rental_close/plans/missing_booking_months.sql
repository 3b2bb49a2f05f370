-- Runs of months without any booking record between two months of a property that have one.
-- DuckDB SQL over the input tables registered under their names.
WITH
b AS (SELECT DISTINCT property_id, CAST(date_trunc('month', month) AS DATE) AS m FROM booking_feed
  WHERE month IS NOT NULL AND property_id IN (SELECT property_id FROM rental_properties)),
l AS (SELECT *, lag(m) OVER (PARTITION BY property_id ORDER BY m) AS p FROM b)
SELECT property_id, strftime(p + INTERVAL 1 MONTH, '%Y-%m') AS first_missing, strftime(m - INTERVAL 1 MONTH, '%Y-%m') AS last_missing,
  date_diff('month', p, m) - 1 AS months FROM l WHERE date_diff('month', p, m) > 1
