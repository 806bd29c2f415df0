-- Estimate store kept current from the stream of writes: the latest usable write per key.
WITH w AS (SELECT * FROM estimate_writes QUALIFY row_number() OVER (PARTITION BY write_id) = 1),
u AS (
  SELECT * FROM w
  WHERE value IS NOT NULL AND NOT isnan(value) AND value <> 0 AND acu IS NOT NULL AND NOT isnan(acu) AND acu <> 0
    AND _id IN (SELECT _id FROM listings)
)
SELECT _id, target, value, acu, written_at AS _mt FROM u
QUALIFY row_number() OVER (PARTITION BY _id, target ORDER BY written_at DESC, write_id DESC) = 1
