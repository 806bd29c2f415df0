-- Per listing and vocabulary column, the code of its rarest canonical token.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
el AS (
  SELECT _id, col, unnest(e) AS elem FROM (
    SELECT _id, unnest(['bsmt', 'feat', 'constr', 'laundry', 'heat', 'ac', 'gatp', 'lkr', 'fce']) AS col,
           unnest([bsmt, feat, constr, laundry, [heat], [ac], [gatp], [lkr], [fce]]) AS e FROM d)
),
el2 AS (SELECT * FROM el WHERE elem IS NOT NULL AND col IN (SELECT col FROM token_vocab)),
hit AS (
  SELECT DISTINCT el2._id, el2.col, coalesce(v.token, dv.token) AS token
  FROM el2 LEFT JOIN token_vocab v ON v.col = el2.col AND v.raw = el2.elem
           LEFT JOIN token_vocab dv ON v.token IS NULL AND dv.col = el2.col AND dv.raw = '-'
  WHERE coalesce(v.token, dv.token) IS NOT NULL
)
,
codes AS (SELECT col, token, row_number() OVER (PARTITION BY col ORDER BY count(*) DESC, token) - 1 AS code FROM hit GROUP BY col, token),
grid AS (SELECT d._id, c.col FROM d CROSS JOIN (SELECT DISTINCT col FROM token_vocab) c)
SELECT grid._id, grid.col, CAST(max(codes.code) AS INTEGER) AS category
FROM grid LEFT JOIN hit ON grid._id = hit._id AND grid.col = hit.col LEFT JOIN codes ON hit.col = codes.col AND hit.token = codes.token
GROUP BY grid._id, grid.col
