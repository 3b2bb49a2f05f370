-- Snapshot rows of the months with booking or financial records received since 2025-12-01.
-- DuckDB SQL over the input tables registered under their names.
WITH
cb_all AS (SELECT DISTINCT * FROM booking_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cb AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cb_all) WHERE rn = 1),
cf_all AS (SELECT DISTINCT * FROM financial_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cf AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cf_all) WHERE rn = 1),
cl AS (
  SELECT p.property_id, p.owner_name, p.city, p.state, p.region, p.status, strftime(b.month, '%Y-%m') AS month, b.num_reservations,
    b.gross_revenue AS gross_booking_revenue, b.occupied_days, f.platform_fee_pct, f.extra_cost, f.gross_revenue AS gross_financial_revenue, f.net_revenue,
    CAST(coalesce(f.gross_revenue, b.gross_revenue) AS DECIMAL(18,2)) AS gross_revenue,
    CAST(round(b.occupied_days * 100 / 30, 2) AS DECIMAL(18,2)) AS occupancy_pct,
    CAST(CASE WHEN coalesce(f.gross_revenue, b.gross_revenue) > 0 THEN sign(CAST(f.net_revenue * 100 AS BIGINT)) * ((20000 * abs(CAST(f.net_revenue * 100 AS BIGINT)) + CAST(coalesce(f.gross_revenue, b.gross_revenue) * 100 AS BIGINT)) // (2 * CAST(coalesce(f.gross_revenue, b.gross_revenue) * 100 AS BIGINT))) * 0.01 END AS DECIMAL(18,2)) AS margin_pct
  FROM rental_properties p JOIN cb b ON p.property_id = b.property_id
  LEFT JOIN cf f ON f.property_id = b.property_id AND f.month = b.month)
SELECT * FROM cl WHERE month IN (
  SELECT strftime(month, '%Y-%m') FROM booking_feed WHERE month IS NOT NULL AND received_at >= TIMESTAMP '2025-12-01 00:00:00'
  UNION SELECT strftime(month, '%Y-%m') FROM financial_feed WHERE month IS NOT NULL AND received_at >= TIMESTAMP '2025-12-01 00:00:00')
