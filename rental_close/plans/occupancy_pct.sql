-- Occupancy of every current booking over thirty days.
-- DuckDB SQL over the input tables registered under their names.
WITH
cb_all AS (SELECT DISTINCT * FROM booking_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cb AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cb_all) WHERE rn = 1)
SELECT property_id, month, occupied_days, CAST(round(occupied_days * 100 / 30, 2) AS DECIMAL(18,2)) AS occupancy_pct FROM cb
