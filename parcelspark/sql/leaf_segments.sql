-- Leaf segments of every training scope over cities with more than 1000 listings.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
t AS (
  SELECT prov, city, area, count(*) AS cnt FROM d
  WHERE coalesce(length(regexp_replace(prov, '^\s+|\s+$', '', 'g')), 0) > 0
    AND coalesce(length(regexp_replace(city, '^\s+|\s+$', '', 'g')), 0) > 0
    AND coalesce(length(regexp_replace(area, '^\s+|\s+$', '', 'g')), 0) > 0
  GROUP BY prov, city, area
),
m AS (SELECT prov, city, area, cnt FROM t QUALIFY row_number() OVER (PARTITION BY prov, city ORDER BY cnt DESC, area) = 1),
e AS (SELECT * FROM m WHERE cnt > 1000),
j AS (
  SELECT s.scope_id, s.datePoint, unnest(CASE WHEN s.propType IS NULL THEN ['Detached', 'Semi-Detached', 'Townhouse', 'Condo'] ELSE [s.propType] END) AS type,
         e.prov, e.area, e.city, CASE WHEN s.sale IS NULL THEN ['S', 'R'] WHEN s.sale THEN ['S'] ELSE ['R'] END AS deals
  FROM train_scopes s JOIN e ON s.prov = e.prov
  WHERE (s.area IS NULL OR s.area = e.area) AND (s.city IS NULL OR s.city = e.city)
),
k AS (SELECT scope_id, datePoint, type, prov, area, city, unnest(deals) AS deal FROM j)
SELECT scope_id, type, prov, area, city, deal,
  CASE type WHEN 'Detached' THEN 'D' WHEN 'Semi-Detached' THEN 'S' WHEN 'Townhouse' THEN 'T' ELSE 'C' END || '.' || prov || '.' || area || '.' ||
  city || '.' || deal || '.' || strftime(datePoint, '%Y-%m-%d') AS key
FROM k
