-- Fenced price-per-difference ratios of sales per market and continuous feature.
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
  SELECT * FROM (
    SELECT _id, prov, city, type, sp, unnest(['flt', 'depth', 'tax', 'bltYr', 'sqft']) AS feature,
      unnest([CASE WHEN flt IS NULL OR len(regexp_extract_all(flt, '[0-9]+(?:\.[0-9]+)?')) = 0 THEN NULL
            WHEN regexp_full_match(array_to_string(regexp_extract_all(flt, '[0-9]+(?:\.[0-9]+)?'), ''), '[0-9]+')
            THEN TRY_CAST(array_to_string(regexp_extract_all(flt, '[0-9]+(?:\.[0-9]+)?'), '') AS DOUBLE)
            ELSE TRY_CAST(regexp_extract_all(flt, '[0-9]+(?:\.[0-9]+)?')[1] AS DOUBLE) END, CASE WHEN depth IS NULL OR len(regexp_extract_all(depth, '[0-9]+(?:\.[0-9]+)?')) = 0 THEN NULL
            WHEN regexp_full_match(array_to_string(regexp_extract_all(depth, '[0-9]+(?:\.[0-9]+)?'), ''), '[0-9]+')
            THEN TRY_CAST(array_to_string(regexp_extract_all(depth, '[0-9]+(?:\.[0-9]+)?'), '') AS DOUBLE)
            ELSE TRY_CAST(regexp_extract_all(depth, '[0-9]+(?:\.[0-9]+)?')[1] AS DOUBLE) END, CASE WHEN tax IS NULL OR len(regexp_extract_all(tax, '[0-9]+(?:\.[0-9]+)?')) = 0 THEN NULL
            WHEN regexp_full_match(array_to_string(regexp_extract_all(tax, '[0-9]+(?:\.[0-9]+)?'), ''), '[0-9]+')
            THEN TRY_CAST(array_to_string(regexp_extract_all(tax, '[0-9]+(?:\.[0-9]+)?'), '') AS DOUBLE)
            ELSE TRY_CAST(regexp_extract_all(tax, '[0-9]+(?:\.[0-9]+)?')[1] AS DOUBLE) END,
              CAST(coalesce(CASE WHEN regexp_full_match(regexp_replace(bltYr, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(bltYr, '^\s+|\s+$', '', 'g') AS INTEGER) END,
                            CASE WHEN regexp_full_match(regexp_replace(rmBltYr, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(rmBltYr, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS DOUBLE),
              coalesce(CASE WHEN regexp_full_match(regexp_replace(sqft, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(sqft, '^\s+|\s+$', '', 'g') AS DOUBLE) END,
                       CASE WHEN regexp_full_match(regexp_replace(rmSqft, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(rmSqft, '^\s+|\s+$', '', 'g') AS DOUBLE) END)]) AS x
    FROM rows WHERE deal = 0)
  WHERE x IS NOT NULL
),
m AS (SELECT prov, city, type, feature, avg(sp) AS sp_mean, avg(x) AS x_mean FROM long GROUP BY ALL),
r AS (SELECT long.*, CASE WHEN x - x_mean = 0 THEN 0 ELSE (sp - sp_mean) / (x - x_mean) END AS ratio
      FROM long JOIN m USING (prov, city, type, feature)),
f AS (SELECT feature, quantile_cont(ratio, 0.25) AS q1, quantile_cont(ratio, 0.75) AS q3 FROM r GROUP BY ALL)
SELECT prov, city, type, feature, count(ratio) AS count, avg(ratio) AS mean, quantile_cont(ratio, 0.5) AS median,
       min(ratio) AS min, max(ratio) AS max, stddev_samp(ratio) AS std
FROM r JOIN f USING (feature)
WHERE ratio > q1 - 1.5 * (q3 - q1) AND ratio < q3 + 1.5 * (q3 - q1)
GROUP BY ALL
