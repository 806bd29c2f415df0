-- One 0/1 indicator per listing, vocabulary column and canonical token.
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
grid AS (SELECT d._id, t.col, t.token FROM d CROSS JOIN (SELECT DISTINCT col, token FROM token_vocab) t)
SELECT grid._id, grid.col, grid.token, CAST(hit._id IS NOT NULL AS INTEGER) AS value
FROM grid LEFT JOIN hit ON grid._id = hit._id AND grid.col = hit.col AND grid.token = hit.token
