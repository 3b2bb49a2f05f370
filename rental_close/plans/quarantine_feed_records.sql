-- Records that can never load, with the first failing check.
-- DuckDB SQL over the input tables registered under their names.
WITH
recs AS (
  SELECT DISTINCT 'bookings' AS feed, record_id, property_id, month, received_at FROM booking_feed
  UNION ALL SELECT DISTINCT 'financials', record_id, property_id, month, received_at FROM financial_feed
  UNION ALL SELECT DISTINCT 'feedbacks', record_id, property_id, month, received_at FROM feedback_feed)
SELECT feed, record_id, property_id, month, CASE WHEN property_id IS NULL THEN 'null_property' WHEN month IS NULL THEN 'null_month' ELSE 'unknown_property' END AS reason
FROM recs WHERE property_id IS NULL OR month IS NULL OR property_id NOT IN (SELECT property_id FROM rental_properties)
