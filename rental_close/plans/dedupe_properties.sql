-- One record per property from the update batch: latest received_at, ties to the row first on its attributes.
-- DuckDB SQL over the input tables registered under their names.
SELECT property_id, owner_name, city, state, region, status, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY received_at DESC,
    owner_name ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, region ASC NULLS FIRST, status ASC NULLS FIRST) AS rn
  FROM property_updates)
WHERE rn = 1
