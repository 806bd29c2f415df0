-- Closing prices described overall, per segment and per segment and month.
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
),
kept AS (
  SELECT * FROM b
  WHERE coalesce(length(regexp_replace(prov, '^\s+|\s+$', '', 'g')), 0) > 0
    AND coalesce(length(regexp_replace(city, '^\s+|\s+$', '', 'g')), 0) > 0
    AND type IS NOT NULL
    AND NOT isnan(lat) AND NOT isnan(lng)
    AND NOT coalesce(deal = 0 AND (lp IS NULL OR isnan(lp) OR lp < 10000), false)
    AND NOT coalesce(deal = 1 AND (lpr IS NULL OR isnan(lpr) OR lpr = 0 OR lpr > 100000), false)
    AND NOT coalesce(lst IN ('Sld', 'Lsd') AND (sp IS NULL OR isnan(sp) OR sp = 0), false)
),
rows AS (SELECT * FROM kept WHERE deal IS NOT NULL AND type IS NOT NULL AND NOT isnan(sp) AND sp > 0)
,
p AS (SELECT deal, type, city, strftime(listed, '%Y%m') AS month,
             CASE WHEN isnan(sp) OR sp = 0 THEN NULL ELSE sp END AS price
      FROM b WHERE deal IS NOT NULL AND type IS NOT NULL)
SELECT CASE GROUPING(deal, type, city, month) WHEN 15 THEN 'all' WHEN 1 THEN 'segment' ELSE 'month' END AS level,
       deal, type, city, month, count(price) AS count, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75,
       max(price) AS max
FROM p GROUP BY GROUPING SETS ((), (deal, type, city), (deal, type, city, month))
