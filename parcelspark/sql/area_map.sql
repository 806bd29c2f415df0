-- Learned area per province and city: the most frequent area, ties to the smallest.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
t AS (
  SELECT prov, city, area, count(*) AS cnt FROM d
  WHERE coalesce(length(regexp_replace(prov, '^\s+|\s+$', '', 'g')), 0) > 0
    AND coalesce(length(regexp_replace(city, '^\s+|\s+$', '', 'g')), 0) > 0
    AND coalesce(length(regexp_replace(area, '^\s+|\s+$', '', 'g')), 0) > 0
  GROUP BY prov, city, area
)
SELECT prov, city, area, cnt AS count FROM t
QUALIFY row_number() OVER (PARTITION BY prov, city ORDER BY cnt DESC, area) = 1
