-- For each column with a null: the most positively correlated other column and its median.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
long AS (SELECT _id, unnest(['mfee', 'tbdrms', 'bdrms', 'br_plus', 'bthrms', 'kch', 'kch_plus', 'tgr', 'gr', 'lp', 'lpr', 'sp', 'depth', 'flt']) AS col,
  unnest([CASE WHEN isnan(mfee) THEN NULL ELSE mfee END, CASE WHEN isnan(tbdrms) THEN NULL ELSE tbdrms END,
          CASE WHEN isnan(bdrms) THEN NULL ELSE bdrms END, CASE WHEN isnan(br_plus) THEN NULL ELSE br_plus END,
          CASE WHEN isnan(bthrms) THEN NULL ELSE bthrms END, CASE WHEN isnan(kch) THEN NULL ELSE kch END,
          CASE WHEN isnan(kch_plus) THEN NULL ELSE kch_plus END, CASE WHEN isnan(tgr) THEN NULL ELSE tgr END,
          CASE WHEN isnan(gr) THEN NULL ELSE gr END, CASE WHEN isnan(lp) THEN NULL ELSE lp END,
          CASE WHEN isnan(lpr) THEN NULL ELSE lpr END, CASE WHEN isnan(sp) THEN NULL ELSE sp END,
          CASE WHEN depth IS NULL OR len(regexp_extract_all(depth, '[0-9]+(?:\.[0-9]+)?')) = 0 THEN NULL
            WHEN regexp_full_match(array_to_string(regexp_extract_all(depth, '[0-9]+(?:\.[0-9]+)?'), ''), '[0-9]+')
            THEN TRY_CAST(array_to_string(regexp_extract_all(depth, '[0-9]+(?:\.[0-9]+)?'), '') AS DOUBLE)
            ELSE TRY_CAST(regexp_extract_all(depth, '[0-9]+(?:\.[0-9]+)?')[1] AS DOUBLE) END, CASE WHEN flt IS NULL OR len(regexp_extract_all(flt, '[0-9]+(?:\.[0-9]+)?')) = 0 THEN NULL
            WHEN regexp_full_match(array_to_string(regexp_extract_all(flt, '[0-9]+(?:\.[0-9]+)?'), ''), '[0-9]+')
            THEN TRY_CAST(array_to_string(regexp_extract_all(flt, '[0-9]+(?:\.[0-9]+)?'), '') AS DOUBLE)
            ELSE TRY_CAST(regexp_extract_all(flt, '[0-9]+(?:\.[0-9]+)?')[1] AS DOUBLE) END]) AS x FROM d)
,
cols AS (SELECT ['mfee', 'tbdrms', 'bdrms', 'br_plus', 'bthrms', 'kch', 'kch_plus', 'tgr', 'gr', 'lp', 'lpr', 'sp', 'depth', 'flt'] AS l),
needs AS (SELECT col FROM long GROUP BY col HAVING count(x) < count(*)),
pairs AS (
  SELECT a.col, b.col AS donor, covar_samp(a.x, b.x) / sqrt(var_samp(a.x) * var_samp(b.x)) AS corr
  FROM long a JOIN long b ON a._id = b._id AND a.col <> b.col
  WHERE a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT col, donor, corr FROM pairs, cols WHERE corr > 0 AND NOT isnan(corr)
  QUALIFY row_number() OVER (PARTITION BY col ORDER BY corr DESC, list_position(l, donor)) = 1
),
med AS (SELECT col AS donor, quantile_cont(x, 0.5) AS fill FROM long GROUP BY ALL)
SELECT needs.col, best.donor, best.corr, med.fill FROM needs LEFT JOIN best USING (col) LEFT JOIN med ON best.donor = med.donor
