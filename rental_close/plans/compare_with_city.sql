-- Each property's gross revenue in a month beside the median of its city.
-- DuckDB SQL over the input tables registered under their names.
WITH
cb_all AS (SELECT DISTINCT * FROM booking_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cb AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cb_all) WHERE rn = 1),
cf_all AS (SELECT DISTINCT * FROM financial_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cf AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cf_all) WHERE rn = 1),
cl AS (
  SELECT p.property_id, p.owner_name, p.city, p.state, p.region, p.status, strftime(b.month, '%Y-%m') AS month, b.num_reservations,
    b.gross_revenue AS gross_booking_revenue, b.occupied_days, f.platform_fee_pct, f.extra_cost, f.gross_revenue AS gross_financial_revenue, f.net_revenue,
    CAST(coalesce(f.gross_revenue, b.gross_revenue) AS DECIMAL(18,2)) AS gross_revenue,
    CAST(round(b.occupied_days * 100 / 30, 2) AS DECIMAL(18,2)) AS occupancy_pct,
    CAST(CASE WHEN coalesce(f.gross_revenue, b.gross_revenue) > 0 THEN sign(CAST(f.net_revenue * 100 AS BIGINT)) * ((20000 * abs(CAST(f.net_revenue * 100 AS BIGINT)) + CAST(coalesce(f.gross_revenue, b.gross_revenue) * 100 AS BIGINT)) // (2 * CAST(coalesce(f.gross_revenue, b.gross_revenue) * 100 AS BIGINT))) * 0.01 END AS DECIMAL(18,2)) AS margin_pct
  FROM rental_properties p JOIN cb b ON p.property_id = b.property_id
  LEFT JOIN cf f ON f.property_id = b.property_id AND f.month = b.month),
n AS (SELECT property_id, city, nullif(trim(regexp_replace(nfc_normalize(city), '[ \t\r\n]+', ' ', 'g')), '') AS spelling FROM rental_properties),
k AS (SELECT *, lower(strip_accents(spelling)) AS plain FROM n),
f AS (SELECT plain, spelling FROM k WHERE plain IS NOT NULL GROUP BY plain, spelling
  QUALIFY row_number() OVER (PARTITION BY plain ORDER BY count(*) DESC, spelling) = 1),
s AS (SELECT k.property_id, k.city, CASE k.plain WHEN 'sao paulo' THEN 'São Paulo' WHEN 'rio de janeiro' THEN 'Rio de Janeiro'
    WHEN 'salvador' THEN 'Salvador' WHEN 'fortaleza' THEN 'Fortaleza' WHEN 'recife' THEN 'Recife' ELSE f.spelling END AS standard_city
  FROM k LEFT JOIN f ON f.plain = k.plain),
g AS (SELECT cl.property_id, cl.month, s.standard_city AS city, cl.gross_revenue, CAST(cl.gross_revenue * 100 AS HUGEINT) AS c
  FROM cl JOIN s USING (property_id) WHERE cl.gross_revenue IS NOT NULL AND s.standard_city IS NOT NULL),
m AS (SELECT city, month, list_sort(list(c)) AS l, count(*) AS n FROM g GROUP BY city, month),
t AS (SELECT city, month, n, l[(n + 1) // 2] + l[n // 2 + 1] AS c2 FROM m)
SELECT property_id, month, city, gross_revenue, CAST(sign(c2) * ((abs(c2) + 1) // 2) * 0.01 AS DECIMAL(18,2)) AS city_median, n AS peers
FROM g JOIN t USING (city, month)
