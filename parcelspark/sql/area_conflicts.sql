-- Listings whose stored area differs from the learned area of their city.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
t AS (
  SELECT prov, city, area, count(*) AS cnt FROM d
  WHERE coalesce(length(regexp_replace(prov, '^\s+|\s+$', '', 'g')), 0) > 0
    AND coalesce(length(regexp_replace(city, '^\s+|\s+$', '', 'g')), 0) > 0
    AND coalesce(length(regexp_replace(area, '^\s+|\s+$', '', 'g')), 0) > 0
  GROUP BY prov, city, area
),
m AS (SELECT prov, city, area FROM t QUALIFY row_number() OVER (PARTITION BY prov, city ORDER BY cnt DESC, area) = 1)
SELECT d._id, d.prov, d.city, d.area, m.area AS learned
FROM d JOIN m ON d.prov = m.prov AND d.city = m.city
WHERE coalesce(length(regexp_replace(d.area, '^\s+|\s+$', '', 'g')), 0) > 0 AND d.area <> m.area
