-- Records received thirty days or more after their month ended.
-- DuckDB SQL over the input tables registered under their names.
WITH
recs AS (
  SELECT DISTINCT 'bookings' AS feed, record_id, property_id, month, received_at FROM booking_feed
  UNION ALL SELECT DISTINCT 'financials', record_id, property_id, month, received_at FROM financial_feed
  UNION ALL SELECT DISTINCT 'feedbacks', record_id, property_id, month, received_at FROM feedback_feed)
SELECT feed, record_id, property_id, month, received_at, CAST(floor(epoch(received_at - CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)) / 86400) AS INTEGER) AS days_late
FROM recs WHERE month IS NOT NULL AND received_at >= CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) + INTERVAL 30 DAY
