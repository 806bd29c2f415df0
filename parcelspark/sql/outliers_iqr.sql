-- Values outside the 1.5 IQR fences replaced by the median.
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
            ELSE TRY_CAST(regexp_extract_all(flt, '[0-9]+(?:\.[0-9]+)?')[1] AS DOUBLE) END]) AS x FROM d),
q AS (SELECT col, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3 FROM long GROUP BY ALL)
SELECT _id, long.col, CASE WHEN x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1) THEN q2 ELSE x END AS value
FROM long JOIN q USING (col)
