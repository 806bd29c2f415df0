-- Price lift of each feature value with a z-interval (null below two prices).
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
rows AS (SELECT * FROM kept WHERE deal IS NOT NULL AND type IS NOT NULL AND NOT isnan(sp) AND sp > 0),
long AS (
  SELECT deal, prov, city, type, sp,
    unnest(['cmty', 'gr', 'bdrms', 'br_plus', 'bthrms', 'kch', 'month']) AS feature,
    unnest([cmty, CAST(CASE WHEN isnan(gr) THEN NULL ELSE gr END AS VARCHAR), CAST(CASE WHEN isnan(bdrms) THEN NULL ELSE bdrms END AS VARCHAR),
            CAST(CASE WHEN isnan(br_plus) THEN NULL ELSE br_plus END AS VARCHAR), CAST(CASE WHEN isnan(bthrms) THEN NULL ELSE bthrms END AS VARCHAR),
            CAST(CASE WHEN isnan(kch) THEN NULL ELSE kch END AS VARCHAR), CAST(month(listed) AS VARCHAR)]) AS value,
    unnest([NULL, CASE WHEN isnan(gr) THEN NULL ELSE gr END, CASE WHEN isnan(bdrms) THEN NULL ELSE bdrms END,
            CASE WHEN isnan(br_plus) THEN NULL ELSE br_plus END, CASE WHEN isnan(bthrms) THEN NULL ELSE bthrms END,
            CASE WHEN isnan(kch) THEN NULL ELSE kch END, CAST(month(listed) AS DOUBLE)]) AS x
  FROM rows
),
pv AS (SELECT deal, prov, city, type, feature, value, count(sp) AS n, avg(sp) AS mean, quantile_cont(sp, 0.5) AS median,
              stddev_samp(sp) AS std, min(sp) AS min, max(sp) AS max
       FROM long WHERE value IS NOT NULL GROUP BY ALL),
mk AS (SELECT deal, prov, city, type, avg(sp) AS m_mean, quantile_cont(sp, 0.5) AS m_median FROM rows GROUP BY ALL),
ft AS (SELECT deal, prov, city, type, feature, avg(x) AS f_mean, quantile_cont(x, 0.5) AS f_median FROM long GROUP BY ALL),
vps AS (
  SELECT pv.*, pv.mean - mk.m_mean AS price_delta,
         pv.mean - CASE WHEN pv.feature = 'cmty' THEN mk.m_mean ELSE ft.f_mean END AS delta,
         pv.median - mk.m_median AS pd_m,
         pv.median - CASE WHEN pv.feature = 'cmty' THEN mk.m_median ELSE ft.f_median END AS delta_m
  FROM pv JOIN mk USING (deal, prov, city, type) JOIN ft USING (deal, prov, city, type, feature)
)
SELECT deal, prov, city, type, feature, value, price_delta,
       CASE WHEN n >= 2 THEN price_delta - 1.96 * std / sqrt(n) END AS lo,
       CASE WHEN n >= 2 THEN price_delta + 1.96 * std / sqrt(n) END AS hi
FROM vps
