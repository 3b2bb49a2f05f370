-- Current bookings of known properties without a current financial record.
-- DuckDB SQL over the input tables registered under their names.
WITH
cb_all AS (SELECT DISTINCT * FROM booking_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cb AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cb_all) WHERE rn = 1),
cf_all AS (SELECT DISTINCT * FROM financial_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cf AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cf_all) WHERE rn = 1)
SELECT property_id, month, num_reservations, gross_revenue FROM cb b
WHERE NOT EXISTS (SELECT 1 FROM cf f WHERE b.property_id = f.property_id AND b.month = f.month)
  AND property_id IN (SELECT property_id FROM rental_properties)
