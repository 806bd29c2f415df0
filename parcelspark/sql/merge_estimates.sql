-- Each listing with its current estimate and accuracy per target.
WITH w AS (SELECT * FROM estimate_writes QUALIFY row_number() OVER (PARTITION BY write_id) = 1),
u AS (
  SELECT * FROM w
  WHERE value IS NOT NULL AND NOT isnan(value) AND value <> 0 AND acu IS NOT NULL AND NOT isnan(acu) AND acu <> 0
),
c AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY _id, target ORDER BY written_at DESC, write_id DESC) = 1),
ids AS (SELECT DISTINCT _id FROM listings)
SELECT ids._id,
  max(value) FILTER (WHERE target = 'value_m1') AS value_m1, max(acu) FILTER (WHERE target = 'value_m1') AS value_m1_acu,
  max(value) FILTER (WHERE target = 'sp_m1') AS sp_m1, max(acu) FILTER (WHERE target = 'sp_m1') AS sp_m1_acu,
  max(value) FILTER (WHERE target = 'rent_m1') AS rent_m1, max(acu) FILTER (WHERE target = 'rent_m1') AS rent_m1_acu,
  max(value) FILTER (WHERE target = 'bltYr_m1') AS bltYr_m1, max(acu) FILTER (WHERE target = 'bltYr_m1') AS bltYr_m1_acu,
  max(value) FILTER (WHERE target = 'sqft_m1') AS sqft_m1, max(acu) FILTER (WHERE target = 'sqft_m1') AS sqft_m1_acu
FROM ids LEFT JOIN c ON ids._id = c._id GROUP BY ids._id
