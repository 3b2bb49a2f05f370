-- The property master after upserting the deduplicated update batch, loaded at 2026-01-06 00:00:00.
-- DuckDB SQL over the input tables registered under their names.
WITH b AS (
  SELECT property_id, owner_name, city, state, region, status FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY received_at DESC,
      owner_name ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, region ASC NULLS FIRST, status ASC NULLS FIRST) AS rn
    FROM property_updates)
  WHERE rn = 1)
SELECT coalesce(b.property_id, t.property_id) AS property_id,
  CASE WHEN b.property_id IS NOT NULL THEN b.owner_name ELSE t.owner_name END AS owner_name,
  CASE WHEN b.property_id IS NOT NULL THEN b.city ELSE t.city END AS city,
  CASE WHEN b.property_id IS NOT NULL THEN b.state ELSE t.state END AS state,
  CASE WHEN b.property_id IS NOT NULL THEN b.region ELSE t.region END AS region,
  CASE WHEN b.property_id IS NOT NULL THEN b.status ELSE t.status END AS status,
  CASE WHEN t.property_id IS NOT NULL THEN t.created_at ELSE TIMESTAMP '2026-01-06 00:00:00' END AS created_at
FROM rental_properties t FULL OUTER JOIN b ON t.property_id = b.property_id
