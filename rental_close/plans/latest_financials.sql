-- Current financial records: latest version per property-month.
-- DuckDB SQL over the input tables registered under their names.
WITH
cf_all AS (SELECT DISTINCT * FROM financial_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cf AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cf_all) WHERE rn = 1)
SELECT b.property_id, b.month, b.platform_fee_pct, b.extra_cost, b.gross_revenue, b.net_revenue, a.created_at, b.received_at AS updated_at, a.versions
FROM cf b JOIN (SELECT property_id, month, min(received_at) AS created_at, count(DISTINCT record_id) AS versions FROM cf_all GROUP BY ALL) a USING (property_id, month)
