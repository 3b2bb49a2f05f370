-- Each property's city in one spelling, with the region and fee of that city.
-- DuckDB SQL over the input tables registered under their names.
WITH
n AS (SELECT property_id, city, nullif(trim(regexp_replace(nfc_normalize(city), '[ \t\r\n]+', ' ', 'g')), '') AS spelling FROM rental_properties),
k AS (SELECT *, lower(strip_accents(spelling)) AS plain FROM n),
f AS (SELECT plain, spelling FROM k WHERE plain IS NOT NULL GROUP BY plain, spelling
  QUALIFY row_number() OVER (PARTITION BY plain ORDER BY count(*) DESC, spelling) = 1),
s AS (SELECT k.property_id, k.city, CASE k.plain WHEN 'sao paulo' THEN 'São Paulo' WHEN 'rio de janeiro' THEN 'Rio de Janeiro'
    WHEN 'salvador' THEN 'Salvador' WHEN 'fortaleza' THEN 'Fortaleza' WHEN 'recife' THEN 'Recife' ELSE f.spelling END AS standard_city
  FROM k LEFT JOIN f ON f.plain = k.plain)
SELECT property_id, city, standard_city, CASE WHEN standard_city IN ('São Paulo', 'Rio de Janeiro') THEN 'Sudeste'
    WHEN standard_city IN ('Salvador', 'Fortaleza', 'Recife') THEN 'Nordeste' END AS region,
  CAST(CASE standard_city WHEN 'São Paulo' THEN 15 WHEN 'Rio de Janeiro' THEN 12 ELSE 18 END AS DECIMAL(5,2)) AS fee_pct FROM s
