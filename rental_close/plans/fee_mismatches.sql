-- Current financial records of known properties whose fee breaks the city rule.
-- DuckDB SQL over the input tables registered under their names.
WITH
cf_all AS (SELECT DISTINCT * FROM financial_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cf AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cf_all) WHERE rn = 1)
SELECT f.property_id, f.month, p.city, f.platform_fee_pct AS recorded_fee, CAST(CASE WHEN p.city = 'São Paulo' THEN 15 WHEN p.city = 'Rio de Janeiro' THEN 12 ELSE 18 END AS DECIMAL(5,2)) AS rule_fee
FROM cf f JOIN rental_properties p USING (property_id) WHERE f.platform_fee_pct IS DISTINCT FROM CAST(CASE WHEN p.city = 'São Paulo' THEN 15 WHEN p.city = 'Rio de Janeiro' THEN 12 ELSE 18 END AS DECIMAL(5,2))
