-- Error of the last estimate written before each sale, per target, type and month.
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
s AS (
  SELECT _id, type, sp, sold, unnest(CASE WHEN deal = 0 THEN ['value_m1', 'sp_m1'] ELSE ['rent_m1'] END) AS target
  FROM b WHERE lst IN ('Sld', 'Lsd') AND deal IS NOT NULL AND type IS NOT NULL AND sp > 0 AND NOT isnan(sp) AND sold IS NOT NULL
),
w AS (SELECT DISTINCT * FROM estimate_writes WHERE value <> 0 AND NOT isnan(value) AND acu <> 0 AND NOT isnan(acu)),
e AS (
  SELECT s.*, (SELECT arg_max(w.value, (w.written_at, w.write_id)) FROM w
               WHERE w._id = s._id AND w.target = s.target AND w.written_at < s.sold::TIMESTAMP) / sp - 1 AS error
  FROM s
)
SELECT target, type, strftime(sold, '%Y-%m') AS month, count(*) AS n, count(error) AS n_est, quantile_cont(error, 0.5) AS bias,
       quantile_cont(abs(error), 0.5) AS p50, quantile_cont(abs(error), 0.9) AS p90
FROM e GROUP BY ALL HAVING count(error) > 0
