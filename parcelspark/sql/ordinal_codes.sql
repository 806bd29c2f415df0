-- Pets, balcony and floor-level codes.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1)
SELECT _id,
  CAST(CASE substr(coalesce(pets, 'None'), 1, 1) WHEN 'N' THEN 0 WHEN 'R' THEN 1 ELSE 2 END AS INTEGER) AS pets_o,
  CAST(CASE balcony WHEN 'None' THEN 0 WHEN 'Open' THEN 1 WHEN 'Terr' THEN 2 WHEN 'Jlte' THEN 3 WHEN 'Encl' THEN 4 ELSE 0 END AS INTEGER) AS balcony_o,
  list_transform(rms, lambda r: CAST(CASE r.l WHEN 'Bsmt' THEN 0 WHEN 'Basement' THEN 0 WHEN 'Bsmnt' THEN 0 WHEN 'Sub-Bsmt' THEN 0 WHEN 'Lower' THEN 0.5
  WHEN 'Main' THEN 1 WHEN 'Flat' THEN 1 WHEN 'Ground' THEN 1 WHEN 'Loft' THEN 1 WHEN 'M' THEN 1 WHEN 'U' THEN 1 WHEN 'Other' THEN 1
  WHEN 'Unknown' THEN 1 WHEN 'Laundry' THEN 1 WHEN 'Upper' THEN 1.5 WHEN 'In Betwn' THEN 1.5 WHEN 'In-Betwn' THEN 1.5 WHEN 'Above' THEN 1.5
  WHEN '2nd' THEN 2 WHEN '2Nd' THEN 2 WHEN 'Second' THEN 2 WHEN '3rd' THEN 3 WHEN '3Rd' THEN 3 WHEN 'Third' THEN 3
  WHEN '4th' THEN 4 WHEN '4Rd' THEN 4 WHEN 'Fourth' THEN 4 WHEN '5th' THEN 5 WHEN 'Fihth' THEN 5 WHEN 'Sixth' THEN 6
  ELSE coalesce(CASE WHEN regexp_full_match(array_to_string(regexp_extract_all(r.l, '[0-9]+(?:\.[0-9]+)?'), ''), '[0-9]+')
                     THEN TRY_CAST(array_to_string(regexp_extract_all(r.l, '[0-9]+(?:\.[0-9]+)?'), '') AS BIGINT)
                     WHEN regexp_full_match(array_to_string(regexp_extract_all(r.l, '[0-9]+(?:\.[0-9]+)?'), ''), '[0-9]+\.[0-9]+')
                     THEN TRY_CAST(split_part(array_to_string(regexp_extract_all(r.l, '[0-9]+(?:\.[0-9]+)?'), ''), '.', 1) AS BIGINT) END, 1) END AS DOUBLE)) AS levels
FROM d
