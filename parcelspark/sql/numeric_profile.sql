-- Profile of numeric listing columns (population skewness and excess kurtosis).
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
long AS (
  SELECT c AS col, CASE WHEN isnan(v) THEN NULL ELSE v END AS x FROM (
    SELECT unnest(['lp', 'lpr', 'sp', 'mfee', 'bdrms', 'tbdrms', 'br_plus', 'bthrms', 'kch', 'kch_plus', 'gr', 'tgr', 'lat', 'lng']) AS c,
           unnest([lp, lpr, sp, mfee, bdrms, tbdrms, br_plus, bthrms, kch, kch_plus, gr, tgr, lat, lng]) AS v FROM d)
)
SELECT col, count(x) AS count, avg(x) AS mean, quantile_cont(x, 0.5) AS median, min(x) AS min, max(x) AS max,
       stddev_samp(x) AS std, var_samp(x) AS variance,
       skewness(x) * (count(x) - 2) / sqrt(count(x) * (count(x) - 1)) AS skewness, kurtosis_pop(x) AS kurtosis
FROM long GROUP BY col
