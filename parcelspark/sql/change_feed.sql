-- Distinct change events of the stream, flattened.
WITH c AS (SELECT * FROM listing_changes QUALIFY row_number() OVER (PARTITION BY token) = 1)
SELECT token, clusterTime AS ts, operationType AS op, documentKey._id AS _id,
       CASE WHEN operationType = 'update' THEN list_sort(map_keys(updateDescription.updatedFields)) END AS keys,
       fullDocument IS NOT NULL AS has_doc
FROM c
