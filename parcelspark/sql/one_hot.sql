-- One-hot preparation of the style column: null or number-like values take the mode.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
m AS (SELECT pstyl AS mode FROM d WHERE pstyl IS NOT NULL AND NOT regexp_full_match(regexp_replace(pstyl, '^\s+|\s+$', '', 'g'), '[0-9]+')
      GROUP BY pstyl ORDER BY count(*) DESC, pstyl LIMIT 1)
SELECT _id, CASE WHEN pstyl IS NULL OR regexp_full_match(regexp_replace(pstyl, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN (SELECT mode FROM m)
                 ELSE pstyl END AS category
FROM d
