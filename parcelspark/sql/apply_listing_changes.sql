-- The listing table after replaying the change stream in token order (selected columns).
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
c AS (SELECT * FROM listing_changes QUALIFY row_number() OVER (PARTITION BY token) = 1),
ev AS (
  SELECT _id, CAST(-1 AS BIGINT) AS token, 'row' AS op, CAST(NULL AS TIMESTAMPTZ) AS ts, lp, lpr, city, onD, _mt FROM d
  UNION ALL
  SELECT documentKey._id, token, operationType, clusterTime,
         TRY_CAST(json_extract(fullDocument, '$.lp') AS DOUBLE), TRY_CAST(json_extract(fullDocument, '$.lpr') AS DOUBLE),
         json_extract_string(fullDocument, '$.city'), TRY_CAST(json_extract(fullDocument, '$.onD') AS INTEGER),
         TRY_CAST(json_extract_string(fullDocument, '$._mt') AS TIMESTAMPTZ)
  FROM c WHERE operationType IN ('insert', 'replace', 'delete')
),
base AS (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY _id ORDER BY token DESC) = 1),
live AS (SELECT * FROM base WHERE op <> 'delete'),
u AS (
  SELECT c.documentKey._id AS _id, c.token, c.clusterTime AS ts, c.updateDescription.updatedFields AS f,
         c.updateDescription.removedFields AS r
  FROM c JOIN live ON c.documentKey._id = live._id WHERE c.operationType = 'update' AND c.token > live.token
),
kv AS (
  SELECT _id, token, unnest(map_keys(f)) AS k, unnest(map_values(f)) AS v FROM u
  UNION ALL
  SELECT _id, token, unnest(r) AS k, CAST(NULL AS VARCHAR) AS v FROM u
),
lastv AS (SELECT _id, k, arg_max_null(v, token) AS v, true AS touched FROM kv GROUP BY _id, k),
lastu AS (SELECT _id, arg_max_null(ts, token) AS ts FROM u GROUP BY _id)
SELECT live._id,
  CASE WHEN l1.touched THEN TRY_CAST(l1.v AS DOUBLE) ELSE live.lp END AS lp,
  CASE WHEN l2.touched THEN TRY_CAST(l2.v AS DOUBLE) ELSE live.lpr END AS lpr,
  CASE WHEN l3.touched THEN l3.v ELSE live.city END AS city,
  CASE WHEN l4.touched THEN TRY_CAST(l4.v AS INTEGER) ELSE live.onD END AS onD,
  CASE WHEN lastu._id IS NOT NULL THEN lastu.ts WHEN live.op <> 'row' THEN live.ts ELSE live._mt END AS _mt
FROM live
LEFT JOIN lastv l1 ON l1._id = live._id AND l1.k = 'lp'
LEFT JOIN lastv l2 ON l2._id = live._id AND l2.k = 'lpr'
LEFT JOIN lastv l3 ON l3._id = live._id AND l3.k = 'city'
LEFT JOIN lastv l4 ON l4._id = live._id AND l4.k = 'onD'
LEFT JOIN lastu ON lastu._id = live._id
