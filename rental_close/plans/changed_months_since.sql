-- Months with records received since 2025-12-01, per feed.
-- DuckDB SQL over the input tables registered under their names.
WITH
recs AS (
  SELECT DISTINCT 'bookings' AS feed, record_id, property_id, month, received_at FROM booking_feed
  UNION ALL SELECT DISTINCT 'financials', record_id, property_id, month, received_at FROM financial_feed
  UNION ALL SELECT DISTINCT 'feedbacks', record_id, property_id, month, received_at FROM feedback_feed)
SELECT strftime(month, '%Y-%m') AS month, count(*) FILTER (WHERE feed = 'bookings') AS booking_records,
  count(*) FILTER (WHERE feed = 'financials') AS financial_records, count(*) FILTER (WHERE feed = 'feedbacks') AS feedback_records,
  max(received_at) AS latest_received_at
FROM recs WHERE month IS NOT NULL AND received_at >= TIMESTAMP '2025-12-01 00:00:00' GROUP BY 1
