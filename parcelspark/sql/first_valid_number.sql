-- First plain number among the built-year and floor-area text columns.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
t AS (SELECT _id, regexp_replace(bltYr, '^\s+|\s+$', '', 'g') AS a, regexp_replace(rmBltYr, '^\s+|\s+$', '', 'g') AS b,
             regexp_replace(sqft, '^\s+|\s+$', '', 'g') AS c, regexp_replace(rmSqft, '^\s+|\s+$', '', 'g') AS e FROM d)
SELECT _id,
  coalesce(CASE WHEN regexp_full_match(a, '[0-9]+') THEN TRY_CAST(a AS INTEGER) END,
           CASE WHEN regexp_full_match(b, '[0-9]+') THEN TRY_CAST(b AS INTEGER) END) AS bltYr_n,
  coalesce(CASE WHEN regexp_full_match(c, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c AS DOUBLE) END,
           CASE WHEN regexp_full_match(e, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(e AS DOUBLE) END) AS sqft_n
FROM t
