-- Every version of a property's owner, place and status, with the time in which it held.
-- DuckDB SQL over the input tables registered under their names.
WITH
u AS (SELECT * FROM property_updates QUALIFY row_number() OVER (PARTITION BY property_id, received_at ORDER BY
    owner_name NULLS FIRST, city NULLS FIRST, state NULLS FIRST, region NULLS FIRST, status NULLS FIRST) = 1),
a AS (SELECT property_id, owner_name, city, state, region, status, NULL::TIMESTAMP AS valid_from FROM rental_properties
  UNION ALL SELECT property_id, owner_name, city, state, region, status, received_at FROM u),
b AS (SELECT *, row_number() OVER w AS n, lag(owner_name) OVER w AS o, lag(city) OVER w AS c, lag(state) OVER w AS s,
    lag(region) OVER w AS r, lag(status) OVER w AS t
  FROM a WINDOW w AS (PARTITION BY property_id ORDER BY valid_from NULLS FIRST)),
v AS (SELECT * FROM b WHERE n = 1 OR o IS DISTINCT FROM owner_name OR c IS DISTINCT FROM city OR s IS DISTINCT FROM state
  OR r IS DISTINCT FROM region OR t IS DISTINCT FROM status)
SELECT property_id, owner_name, city, state, region, status, valid_from,
  lead(valid_from) OVER (PARTITION BY property_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM v
