-- The no-reservation rule over current bookings and their rating.
-- DuckDB SQL over the input tables registered under their names.
WITH
cb_all AS (SELECT DISTINCT * FROM booking_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cb AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cb_all) WHERE rn = 1),
cfb0_all AS (SELECT DISTINCT * FROM feedback_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cfb0 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cfb0_all) WHERE rn = 1)
SELECT b.property_id, b.month, b.num_reservations, CASE WHEN b.num_reservations = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE b.gross_revenue END AS gross_revenue,
  CASE WHEN b.num_reservations = 0 THEN NULL ELSE fb.avg_rating END AS avg_rating, coalesce(b.num_reservations = 0, false) AS gated
FROM cb b LEFT JOIN cfb0 fb USING (property_id, month)
