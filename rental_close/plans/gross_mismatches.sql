-- Property-months whose booking and financial gross differ.
-- DuckDB SQL over the input tables registered under their names.
WITH
cb_all AS (SELECT DISTINCT * FROM booking_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cb AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cb_all) WHERE rn = 1),
cf_all AS (SELECT DISTINCT * FROM financial_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cf AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cf_all) WHERE rn = 1)
SELECT b.property_id, b.month, b.gross_revenue AS gross_booking_revenue, f.gross_revenue AS gross_financial_revenue,
  CAST(f.gross_revenue - b.gross_revenue AS DECIMAL(18,2)) AS difference FROM cb b JOIN cf f USING (property_id, month) WHERE b.gross_revenue <> f.gross_revenue
