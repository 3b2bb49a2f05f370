-- Margin of every current financial record.
-- DuckDB SQL over the input tables registered under their names.
WITH
cf_all AS (SELECT DISTINCT * FROM financial_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cf AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cf_all) WHERE rn = 1)
SELECT property_id, month, gross_revenue, net_revenue, CAST(CASE WHEN gross_revenue > 0 THEN sign(CAST(net_revenue * 100 AS BIGINT)) * ((20000 * abs(CAST(net_revenue * 100 AS BIGINT)) + CAST(gross_revenue * 100 AS BIGINT)) // (2 * CAST(gross_revenue * 100 AS BIGINT))) * 0.01 END AS DECIMAL(18,2)) AS margin_pct FROM cf
