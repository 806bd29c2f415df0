-- Listings never estimated for value, or changed since their last usable estimate.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
c AS (SELECT * FROM listing_changes QUALIFY row_number() OVER (PARTITION BY token) = 1),
rel AS (SELECT documentKey._id AS _id, max(clusterTime) AS last_change FROM c
        WHERE operationType = 'insert'
           OR (operationType = 'update' AND len(list_intersect(map_keys(updateDescription.updatedFields),
               ['addr', 'lat', 'lp', 'lpr', 'city', 'onD', 'bdrms', 'br_plus', 'bthrms', 'kch', 'kch_plus', 'gr', 'ptype2',
                'pstyl', 'sqft', 'age', 'rmSqft', 'rmBltYr'])) > 0)
        GROUP BY ALL),
w AS (SELECT * FROM estimate_writes QUALIFY row_number() OVER (PARTITION BY write_id) = 1),
u AS (SELECT * FROM w WHERE target = 'value_m1' AND value IS NOT NULL AND NOT isnan(value) AND value <> 0
        AND acu IS NOT NULL AND NOT isnan(acu) AND acu <> 0),
cur AS (SELECT _id, max(written_at) AS last_write FROM u GROUP BY ALL)
SELECT d._id, rel.last_change, cur.last_write,
       CASE WHEN cur.last_write IS NULL THEN 'never' ELSE 'changed' END AS reason
FROM d LEFT JOIN rel ON d._id = rel._id LEFT JOIN cur ON d._id = cur._id
WHERE cur.last_write IS NULL OR rel.last_change > cur.last_write
