-- Label codes from the saved dictionaries, extended for unseen labels in label order.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
b AS (
  SELECT *,
    CASE WHEN saletp IS NULL THEN NULL
         WHEN len(saletp) = 0 THEN 0
         WHEN len(saletp) = 1 THEN CASE WHEN saletp[1] = 'Sale' THEN 0 WHEN saletp[1] IN ('Lease', 'Rent') THEN 1 END
         WHEN coalesce(CASE WHEN isnan(lpr) THEN NULL ELSE lpr END, 0) = 0 THEN 0
         WHEN coalesce(CASE WHEN isnan(lp) THEN NULL ELSE lp END, 0) = 0 THEN 1
    END AS deal,
    list_filter(list_transform(ptype2, lambda x: CASE
      WHEN starts_with(lower(x), 'semi-') THEN 'Semi-Detached'
      WHEN starts_with(lower(x), 'det') OR starts_with(lower(x), 'cottage') OR starts_with(lower(x), 'link')
           OR starts_with(lower(x), 'rural resid') THEN 'Detached'
      WHEN starts_with(lower(x), 'att') OR starts_with(lower(x), 'townhouse') THEN 'Townhouse'
      WHEN starts_with(lower(x), 'apartment') OR starts_with(lower(x), 'condo apt') OR starts_with(lower(x), 'co-op apt')
           OR starts_with(lower(x), 'co-ownership apt') OR starts_with(lower(x), 'comm element condo')
           OR starts_with(lower(x), 'leasehold condo') THEN 'Condo' END), lambda t: t IS NOT NULL)[1] AS type,
    CASE WHEN onD BETWEEN 10000000 AND 99999999
         THEN try_strptime(printf('%04d-%02d-%02d', onD // 10000, least(greatest((onD // 100) % 100, 1), 12), onD % 100), '%Y-%m-%d')::DATE
         WHEN onD BETWEEN 1000000 AND 9999999
         THEN try_strptime(printf('%04d-%02d-%02d', onD // 1000, least(greatest((onD // 100) % 10, 1), 12), onD % 100), '%Y-%m-%d')::DATE
    END AS listed,
    CASE WHEN sldd BETWEEN 10000000 AND 99999999
         THEN try_strptime(printf('%04d-%02d-%02d', sldd // 10000, least(greatest((sldd // 100) % 100, 1), 12), sldd % 100), '%Y-%m-%d')::DATE
         WHEN sldd BETWEEN 1000000 AND 9999999
         THEN try_strptime(printf('%04d-%02d-%02d', sldd // 1000, least(greatest((sldd // 100) % 10, 1), 12), sldd % 100), '%Y-%m-%d')::DATE
    END AS sold,
    CASE WHEN offD BETWEEN 10000000 AND 99999999
         THEN try_strptime(printf('%04d-%02d-%02d', offD // 10000, least(greatest((offD // 100) % 100, 1), 12), offD % 100), '%Y-%m-%d')::DATE
         WHEN offD BETWEEN 1000000 AND 9999999
         THEN try_strptime(printf('%04d-%02d-%02d', offD // 1000, least(greatest((offD // 100) % 10, 1), 12), offD % 100), '%Y-%m-%d')::DATE
    END AS delisted
  FROM d
)
,
long AS (
  SELECT _id, c AS col, coalesce(v, 'unknown') AS label FROM (
    SELECT _id, unnest(['lst', 'prov', 'area', 'city', 'cmty', 'st', 'zip', 'rltr', 'type', 'pstyl', 'ptp', 'zone']) AS c,
           unnest([lst, prov, area, city, cmty, st, zip, rltr, type, pstyl, ptp, zone]) AS v FROM b)
),
new AS (SELECT DISTINCT col, label FROM long WHERE (col, label) NOT IN (SELECT (col, label) FROM label_state)),
top AS (SELECT col, max(i) AS top FROM label_state GROUP BY ALL),
codes AS (
  SELECT col, label, i FROM label_state
  UNION ALL
  SELECT new.col, new.label, coalesce(top.top, -1) + row_number() OVER (PARTITION BY new.col ORDER BY new.label) AS i
  FROM new LEFT JOIN top USING (col)
)
SELECT long._id, long.col, CAST(codes.i AS INTEGER) AS code FROM long LEFT JOIN codes USING (col, label)
