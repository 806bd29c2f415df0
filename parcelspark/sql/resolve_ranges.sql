-- Floor-area text resolved to one number; room-measured area filled from it.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
t AS (SELECT _id, regexp_replace(sqft, '^\s+|\s+$', '', 'g') AS s, regexp_replace(rmSqft, '^\s+|\s+$', '', 'g') AS r FROM d),
v AS (SELECT _id, r,
  CASE WHEN regexp_full_match(s, '([0-9]+(?:\.[0-9]+)?)\s*-\s*([0-9]+(?:\.[0-9]+)?)')
         THEN (CAST(regexp_extract(s, '^([0-9]+(?:\.[0-9]+)?)\s*-\s*([0-9]+(?:\.[0-9]+)?)$', 1) AS DOUBLE)
             + CAST(regexp_extract(s, '^([0-9]+(?:\.[0-9]+)?)\s*-\s*([0-9]+(?:\.[0-9]+)?)$', 2) AS DOUBLE)) / 2
       WHEN regexp_full_match(s, '([0-9]+(?:\.[0-9]+)?)\s*\+')
         THEN CAST(regexp_extract(s, '^([0-9]+(?:\.[0-9]+)?)', 1) AS DOUBLE)
       WHEN regexp_full_match(s, '<\s*([0-9]+(?:\.[0-9]+)?)')
         THEN CAST(regexp_extract(s, '([0-9]+(?:\.[0-9]+)?)$', 1) AS DOUBLE) * 0.75
       WHEN regexp_full_match(s, '[0-9]+(\.[0-9]+)?') THEN CAST(s AS DOUBLE) END AS sqft_r
  FROM t)
SELECT _id, sqft_r, coalesce(CASE WHEN regexp_full_match(r, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(r AS DOUBLE) END, sqft_r) AS rmsqft_f
FROM v
