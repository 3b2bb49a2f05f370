-- Current bookings with reservations of properties not exactly active.
-- DuckDB SQL over the input tables registered under their names.
WITH
cb_all AS (SELECT DISTINCT * FROM booking_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cb AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cb_all) WHERE rn = 1)
SELECT b.property_id, p.status, b.month, b.num_reservations FROM cb b JOIN rental_properties p USING (property_id)
WHERE b.num_reservations > 0 AND p.status IS DISTINCT FROM 'active'
