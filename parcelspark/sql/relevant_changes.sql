-- Change events that trigger a rescore: inserts and updates of watched fields.
WITH c AS (SELECT * FROM listing_changes QUALIFY row_number() OVER (PARTITION BY token) = 1)
SELECT token, documentKey._id AS _id, operationType AS op FROM c
WHERE operationType = 'insert'
   OR (operationType = 'update' AND len(list_intersect(map_keys(updateDescription.updatedFields),
        ['addr', 'lat', 'lp', 'lpr', 'city', 'onD', 'bdrms', 'br_plus', 'bthrms', 'kch', 'kch_plus', 'gr', 'ptype2',
         'pstyl', 'sqft', 'age', 'rmSqft', 'rmBltYr'])) > 0)
