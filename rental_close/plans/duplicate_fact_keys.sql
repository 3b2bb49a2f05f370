-- Fact keys with a NULL part or with records tied on the latest instant.
-- DuckDB SQL over the input tables registered under their names.
WITH
recs AS (
  SELECT DISTINCT 'bookings' AS feed, record_id, property_id, month, received_at FROM booking_feed
  UNION ALL SELECT DISTINCT 'financials', record_id, property_id, month, received_at FROM financial_feed
  UNION ALL SELECT DISTINCT 'feedbacks', record_id, property_id, month, received_at FROM feedback_feed)
SELECT feed, property_id, month, CASE WHEN property_id IS NULL OR month IS NULL THEN 'null_key' ELSE 'tied_latest' END AS problem, records FROM (
  SELECT feed, property_id, month, count(*) AS records,
    count(*) FILTER (WHERE received_at = latest) AS at_latest FROM (SELECT *, max(received_at) OVER (PARTITION BY feed, property_id, month) AS latest FROM recs) GROUP BY ALL)
WHERE property_id IS NULL OR month IS NULL OR at_latest >= 2
