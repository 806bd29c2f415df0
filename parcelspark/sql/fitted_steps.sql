-- Asking price and width of the floor-area range relative to their means, and the ends of the range.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
t AS (SELECT _id, CASE WHEN isnan(lp) THEN NULL ELSE lp END AS ask, regexp_replace(sqft, '^\s+|\s+$', '', 'g') AS s FROM d),
a AS (
  SELECT _id, ask,
    CASE WHEN regexp_full_match(s, '[0-9]+(\.[0-9]+)?') THEN s::DOUBLE
         WHEN regexp_full_match(s, '[0-9]+(\.[0-9]+)?\s*-\s*[0-9]+(\.[0-9]+)?') THEN trim(split_part(s, '-', 1))::DOUBLE END AS area_lo,
    CASE WHEN regexp_full_match(s, '[0-9]+(\.[0-9]+)?') THEN s::DOUBLE
         WHEN regexp_full_match(s, '[0-9]+(\.[0-9]+)?\s*-\s*[0-9]+(\.[0-9]+)?') THEN trim(split_part(s, '-', 2))::DOUBLE END AS area_hi
  FROM t
)
SELECT _id, ask - avg(ask) OVER () AS ask_c, area_lo, area_hi, area_hi - area_lo - avg(area_hi - area_lo) OVER () AS span_c FROM a
