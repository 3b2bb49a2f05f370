-- Records whose property id is unknown to the master.
-- DuckDB SQL over the input tables registered under their names.
WITH
recs AS (
  SELECT DISTINCT 'bookings' AS feed, record_id, property_id, month, received_at FROM booking_feed
  UNION ALL SELECT DISTINCT 'financials', record_id, property_id, month, received_at FROM financial_feed
  UNION ALL SELECT DISTINCT 'feedbacks', record_id, property_id, month, received_at FROM feedback_feed)
SELECT feed, record_id, property_id, month, received_at FROM recs WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM rental_properties)
