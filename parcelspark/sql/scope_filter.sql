-- Raw residential listings inside training scope 1 (type patterns matched anywhere, any case).
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
s AS (SELECT * FROM train_scopes WHERE scope_id = 1)
SELECT d._id FROM d, s
WHERE d.ptype = 'r'
  AND (s.prov IS NULL OR d.prov = s.prov) AND (s.area IS NULL OR d.area = s.area) AND (s.city IS NULL OR d.city = s.city)
  AND (s.propType IS NULL OR coalesce(len(list_filter(d.ptype2, lambda x: CASE s.propType
        WHEN 'Semi-Detached' THEN contains(lower(x), 'semi-')
        WHEN 'Detached' THEN contains(lower(x), 'det') OR contains(lower(x), 'cottage') OR contains(lower(x), 'link') OR contains(lower(x), 'rural resid')
        WHEN 'Townhouse' THEN contains(lower(x), 'att') OR contains(lower(x), 'townhouse')
        WHEN 'Condo' THEN contains(lower(x), 'apartment') OR contains(lower(x), 'condo apt') OR contains(lower(x), 'co-op apt')
             OR contains(lower(x), 'co-ownership apt') OR contains(lower(x), 'comm element condo') OR contains(lower(x), 'leasehold condo')
        END)) > 0, false))
  AND (s.sale IS NULL OR (s.sale AND coalesce(list_contains(d.saletp, 'Sale'), false))
       OR (NOT s.sale AND coalesce(list_contains(d.saletp, 'Lease') OR list_contains(d.saletp, 'Rent'), false)))
