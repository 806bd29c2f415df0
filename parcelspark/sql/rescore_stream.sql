-- Per listing in the table: first and last relevant token and the number of relevant events.
WITH c AS (SELECT * FROM listing_changes QUALIFY row_number() OVER (PARTITION BY token) = 1),
rel AS (SELECT token, documentKey._id AS _id FROM c
        WHERE operationType = 'insert'
           OR (operationType = 'update' AND len(list_intersect(map_keys(updateDescription.updatedFields),
               ['addr', 'lat', 'lp', 'lpr', 'city', 'onD', 'bdrms', 'br_plus', 'bthrms', 'kch', 'kch_plus', 'gr', 'ptype2',
                'pstyl', 'sqft', 'age', 'rmSqft', 'rmBltYr'])) > 0))
SELECT _id, min(token) AS first_token, max(token) AS last_token, count(*) AS n_events
FROM rel WHERE _id IN (SELECT _id FROM listings) GROUP BY ALL
