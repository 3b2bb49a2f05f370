-- Current bookings: latest version per property-month.
-- DuckDB SQL over the input tables registered under their names.
WITH
cb_all AS (SELECT DISTINCT * FROM booking_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cb AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cb_all) WHERE rn = 1)
SELECT b.property_id, b.month, b.num_reservations, b.occupied_days, b.gross_revenue, a.created_at, b.received_at AS updated_at, a.versions
FROM cb b JOIN (SELECT property_id, month, min(received_at) AS created_at, count(DISTINCT record_id) AS versions FROM cb_all GROUP BY ALL) a USING (property_id, month)
