-- Revenue of each month 30 days after its end and with all records received since.
-- DuckDB SQL over the input tables registered under their names.
WITH
b1 AS (SELECT * FROM booking_feed WHERE property_id IS NOT NULL AND month IS NOT NULL AND received_at < month + INTERVAL 1 MONTH + INTERVAL 30 DAY
  QUALIFY row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) = 1),
f1 AS (SELECT * FROM financial_feed WHERE property_id IS NOT NULL AND month IS NOT NULL AND received_at < month + INTERVAL 1 MONTH + INTERVAL 30 DAY
  QUALIFY row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) = 1),
b2 AS (SELECT * FROM booking_feed WHERE property_id IS NOT NULL AND month IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) = 1),
f2 AS (SELECT * FROM financial_feed WHERE property_id IS NOT NULL AND month IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) = 1),
early AS (SELECT b.property_id, b.month, coalesce(f.gross_revenue, b.gross_revenue) AS gross, f.net_revenue AS net
  FROM b1 b JOIN rental_properties USING (property_id) LEFT JOIN f1 f ON f.property_id = b.property_id AND f.month = b.month),
late AS (SELECT b.property_id, b.month, coalesce(f.gross_revenue, b.gross_revenue) AS gross, f.net_revenue AS net
  FROM b2 b JOIN rental_properties USING (property_id) LEFT JOIN f2 f ON f.property_id = b.property_id AND f.month = b.month)
SELECT strftime(l.month, '%Y-%m') AS month, CAST(coalesce(sum(e.gross), 0) AS DECIMAL(18,2)) AS first_gross,
  CAST(coalesce(sum(l.gross), 0) AS DECIMAL(18,2)) AS final_gross, CAST(coalesce(sum(e.net), 0) AS DECIMAL(18,2)) AS first_net,
  CAST(coalesce(sum(l.net), 0) AS DECIMAL(18,2)) AS final_net,
  count(*) FILTER (e.property_id IS NULL OR e.gross IS DISTINCT FROM l.gross OR e.net IS DISTINCT FROM l.net) AS changed_properties
FROM late l LEFT JOIN early e ON e.property_id = l.property_id AND e.month = l.month GROUP BY l.month
