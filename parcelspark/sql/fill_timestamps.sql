-- Missing event times filled forward, then backward, per listing in token order.
WITH c AS (SELECT * FROM listing_changes QUALIFY row_number() OVER (PARTITION BY token) = 1),
f AS (SELECT token, documentKey._id AS _id,
        coalesce(last_value(clusterTime IGNORE NULLS) OVER (PARTITION BY documentKey._id ORDER BY token ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                 first_value(clusterTime IGNORE NULLS) OVER (PARTITION BY documentKey._id ORDER BY token ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS ts
      FROM c)
SELECT token, _id, CAST(floor(epoch(ts)) AS BIGINT) AS ts_s FROM f
