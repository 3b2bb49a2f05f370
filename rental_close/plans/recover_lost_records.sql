-- Records whose property id differs from one known id only in case or outer white space.
-- DuckDB SQL over the input tables registered under their names.
WITH
r AS (SELECT DISTINCT 'bookings' AS feed, record_id, property_id, month, received_at FROM booking_feed
  UNION ALL SELECT DISTINCT 'financials', record_id, property_id, month, received_at FROM financial_feed
  UNION ALL SELECT DISTINCT 'feedbacks', record_id, property_id, month, received_at FROM feedback_feed),
p AS (SELECT lower(trim(property_id, E' \t\r\n')) AS plain, min(property_id) AS matched_id FROM rental_properties
  GROUP BY plain HAVING count(*) = 1),
x AS (SELECT r.*, p.matched_id FROM r JOIN p ON p.plain = lower(trim(r.property_id, E' \t\r\n'))
  WHERE month IS NOT NULL AND property_id NOT IN (SELECT property_id FROM rental_properties)),
c AS (SELECT feed, record_id, property_id AS id, month, received_at FROM r WHERE month IS NOT NULL
    AND property_id IN (SELECT property_id FROM rental_properties)
  UNION ALL SELECT feed, record_id, matched_id, month, received_at FROM x),
w AS (SELECT feed, record_id FROM c QUALIFY row_number() OVER (PARTITION BY feed, id, month ORDER BY received_at DESC, record_id DESC) = 1)
SELECT feed, record_id, property_id, matched_id, month, (feed, record_id) IN (SELECT (feed, record_id) FROM w) AS becomes_current FROM x
