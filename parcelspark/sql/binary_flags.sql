-- Yes/no fields as 0/1 flags.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1)
SELECT _id, flag, CAST(coalesce(v = tok, false) AS INTEGER) AS value FROM (
  SELECT _id,
    unnest(['cac_inc', 'comel_inc', 'heat_inc', 'prkg_inc', 'hydro_inc', 'water_inc', 'all_inc', 'pvt_ent', 'insur_bldg',
            'tv', 'den_fr', 'ens_lndry', 'status']) AS flag,
    unnest([cac_inc, comel_inc, heat_inc, prkg_inc, hydro_inc, water_inc, all_inc, pvt_ent, insur_bldg, tv, den_fr,
            ens_lndry, status]) AS v,
    unnest(['Y', 'Y', 'Y', 'Y', 'Y', 'Y', 'Y', 'Y', 'Y', 'Y', 'Y', 'Y', 'A']) AS tok
  FROM d)
