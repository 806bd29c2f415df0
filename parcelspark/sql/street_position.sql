-- Street code (saved street dictionary, extended) times 100000 plus the street number.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
lab AS (SELECT _id, coalesce(st, 'unknown') AS label,
          array_to_string(regexp_extract_all(st_num, '[0-9]+(?:\.[0-9]+)?'), '') AS j FROM d),
saved AS (SELECT label, i FROM label_state WHERE col = 'st'),
new AS (SELECT DISTINCT label FROM lab WHERE label NOT IN (SELECT label FROM saved)),
codes AS (
  SELECT label, i FROM saved
  UNION ALL
  SELECT label, (SELECT coalesce(max(i), -1) FROM saved) + row_number() OVER (ORDER BY label) FROM new
)
SELECT lab._id,
  CAST(codes.i AS BIGINT) * 100000 + CASE WHEN regexp_full_match(j, '[0-9]+') THEN TRY_CAST(j AS BIGINT)
                                          WHEN regexp_full_match(j, '[0-9]+\.[0-9]+') THEN TRY_CAST(split_part(j, '.', 1) AS BIGINT) END AS pos
FROM lab LEFT JOIN codes USING (label)
