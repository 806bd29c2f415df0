-- Listing rows plus one row per distinct insert event with its document's fields (selected columns).
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
c AS (SELECT * FROM listing_changes QUALIFY row_number() OVER (PARTITION BY token) = 1)
SELECT _id, city, lp, onD FROM d
UNION ALL
SELECT json_extract_string(fullDocument, '$._id'), json_extract_string(fullDocument, '$.city'),
       TRY_CAST(json_extract(fullDocument, '$.lp') AS DOUBLE), TRY_CAST(json_extract(fullDocument, '$.onD') AS INTEGER)
FROM c WHERE operationType = 'insert'
