-- Per city as recorded and month: booked rows, gross, net and mean rating.
-- DuckDB SQL over the input tables registered under their names.
WITH
cb_all AS (SELECT DISTINCT * FROM booking_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cb AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cb_all) WHERE rn = 1),
cf_all AS (SELECT DISTINCT * FROM financial_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cf AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cf_all) WHERE rn = 1),
cfb0_all AS (SELECT DISTINCT * FROM feedback_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cfb0 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cfb0_all) WHERE rn = 1),
cfb0_j AS (SELECT *, CASE WHEN json_valid(trim(complaint_categories)) THEN trim(complaint_categories)
  WHEN json_valid(replace(trim(complaint_categories), '''', '"')) THEN replace(trim(complaint_categories), '''', '"') END AS _j FROM cfb0),
cfb0_p AS (SELECT * EXCLUDE (_j), CASE WHEN _j IS NOT NULL AND json_type(_j) = 'OBJECT'
  AND list_bool_and(list_transform(json_extract(_j, '$.*'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT'))) IS NOT FALSE
  THEN json(_j)::VARCHAR END AS cj FROM cfb0_j),
cfb AS (SELECT * FROM cfb0_p),
v AS (
  SELECT p.property_id, p.owner_name, p.city, p.state, p.region, b.month, b.num_reservations, b.occupied_days,
    CAST(coalesce(f.gross_revenue, b.gross_revenue) AS DECIMAL(18,2)) AS gross_revenue, f.platform_fee_pct, f.extra_cost, f.net_revenue,
    CAST(CASE WHEN coalesce(f.gross_revenue, b.gross_revenue) > 0 THEN sign(CAST(f.net_revenue * 100 AS BIGINT)) * ((20000 * abs(CAST(f.net_revenue * 100 AS BIGINT)) + CAST(coalesce(f.gross_revenue, b.gross_revenue) * 100 AS BIGINT)) // (2 * CAST(coalesce(f.gross_revenue, b.gross_revenue) * 100 AS BIGINT))) * 0.01 END AS DECIMAL(18,2)) AS margin_pct,
    fb.avg_rating, CASE WHEN fb.property_id IS NOT NULL THEN coalesce(fb.cj, '{}') END AS complaint_categories, nullif(fb.summary_ai, '') AS summary_ai
  FROM rental_properties p
  LEFT JOIN cb b ON p.property_id = b.property_id
  LEFT JOIN cf f ON f.property_id = b.property_id AND f.month = b.month
  LEFT JOIN cfb fb ON fb.property_id = b.property_id AND fb.month = b.month)
SELECT city, month, count(*) AS properties,
  CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(18,2)) AS total_gross, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(18,2)) AS total_net,
  CAST(CASE WHEN count(avg_rating) > 0 THEN sign(sum(CAST(avg_rating * 100 AS BIGINT))) * ((2 * abs(sum(CAST(avg_rating * 100 AS BIGINT))) + count(avg_rating)) // (2 * count(avg_rating))) * 0.01 END AS DECIMAL(3,2)) AS mean_rating
FROM v WHERE month IS NOT NULL GROUP BY city, month
