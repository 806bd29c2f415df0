-- Area filled from the province-and-city lookup when blank, else kept; Other when unknown.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
lk AS (SELECT DISTINCT ON (prov, city) prov, city, area FROM area_lookup)
SELECT d._id, d.prov, d.city,
       CASE WHEN coalesce(length(regexp_replace(d.area, '^\s+|\s+$', '', 'g')), 0) = 0 THEN coalesce(lk.area, 'Other')
            ELSE d.area END AS area
FROM d LEFT JOIN lk ON d.prov = lk.prov AND d.city = lk.city
