-- Master properties without any booking record of a known month.
-- DuckDB SQL over the input tables registered under their names.
WITH
x AS (SELECT 1)
SELECT property_id, owner_name, city, status, created_at FROM rental_properties p
WHERE NOT EXISTS (SELECT 1 FROM booking_feed b WHERE b.property_id = p.property_id AND b.month IS NOT NULL)
