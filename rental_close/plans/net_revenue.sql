-- Net revenue recomputed for every current financial record.
-- DuckDB SQL over the input tables registered under their names.
WITH
cf_all AS (SELECT DISTINCT * FROM financial_feed WHERE property_id IS NOT NULL AND month IS NOT NULL),
cf AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY received_at DESC, record_id DESC) AS rn FROM cf_all) WHERE rn = 1)
SELECT property_id, month, gross_revenue, platform_fee_pct, extra_cost, CAST(sign(CAST(gross_revenue * 100 AS HUGEINT) * 10000 - CAST(gross_revenue * 100 AS HUGEINT) * CAST(platform_fee_pct * 100 AS HUGEINT) - CAST(extra_cost * 100 AS HUGEINT) * 10000) * ((2 * abs(CAST(gross_revenue * 100 AS HUGEINT) * 10000 - CAST(gross_revenue * 100 AS HUGEINT) * CAST(platform_fee_pct * 100 AS HUGEINT) - CAST(extra_cost * 100 AS HUGEINT) * 10000) + 10000) // 20000) * 0.01 AS DECIMAL(18,2)) AS computed_net FROM cf
