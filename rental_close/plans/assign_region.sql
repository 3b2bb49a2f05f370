-- Each property's region as its city implies.
-- DuckDB SQL over the input tables registered under their names.
WITH
x AS (SELECT 1)
SELECT property_id, city, region AS stored_region, CASE WHEN city IN ('São Paulo', 'Rio de Janeiro') THEN 'Sudeste' WHEN city IN ('Salvador', 'Fortaleza', 'Recife') THEN 'Nordeste' END AS derived_region FROM rental_properties
