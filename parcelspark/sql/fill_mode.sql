-- Missing values filled by the column mode (numbers in shortest decimal text).
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
long AS (SELECT _id, unnest(['gr', 'bdrms', 'pstyl', 'heat']) AS col,
           unnest([CAST(CASE WHEN isnan(gr) THEN NULL ELSE gr END AS VARCHAR), CAST(CASE WHEN isnan(bdrms) THEN NULL ELSE bdrms END AS VARCHAR), pstyl, heat]) AS value,
           unnest([CASE WHEN isnan(gr) THEN NULL ELSE gr END, CASE WHEN isnan(bdrms) THEN NULL ELSE bdrms END, NULL, NULL]) AS num
         FROM d),
c AS (SELECT col, value, num, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
m AS (SELECT col, value AS mode FROM c QUALIFY row_number() OVER (PARTITION BY col ORDER BY n DESC, num, value) = 1)
SELECT _id, long.col, coalesce(value, mode) AS value FROM long JOIN m USING (col)
