-- Current feedback without a current booking.
-- DuckDB SQL over the input tables registered under their names.
WITH
cb_all AS (SELECT DISTINCT * FROM booking_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cb AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cb_all) WHERE rn = 1),
cfb0_all AS (SELECT DISTINCT * FROM feedback_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cfb0 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cfb0_all) WHERE rn = 1)
SELECT property_id, month, avg_rating FROM cfb0 f WHERE NOT EXISTS (SELECT 1 FROM cb b WHERE b.property_id = f.property_id AND b.month = f.month)
