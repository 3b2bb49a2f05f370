-- The platform fee rate of each property by city.
-- DuckDB SQL over the input tables registered under their names.
WITH
x AS (SELECT 1)
SELECT property_id, city, CAST(CASE WHEN city = 'São Paulo' THEN 15 WHEN city = 'Rio de Janeiro' THEN 12 ELSE 18 END AS DECIMAL(5,2)) AS fee_pct FROM rental_properties
