-- Baths and bath pieces per floor level 0-3.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
e AS (SELECT _id, list_transform(bths, lambda x: {'k': least(greatest(round(CASE x.l WHEN 'Bsmt' THEN 0 WHEN 'Basement' THEN 0 WHEN 'Bsmnt' THEN 0 WHEN 'Sub-Bsmt' THEN 0 WHEN 'Lower' THEN 0.5
  WHEN 'Main' THEN 1 WHEN 'Flat' THEN 1 WHEN 'Ground' THEN 1 WHEN 'Loft' THEN 1 WHEN 'M' THEN 1 WHEN 'U' THEN 1 WHEN 'Other' THEN 1
  WHEN 'Unknown' THEN 1 WHEN 'Laundry' THEN 1 WHEN 'Upper' THEN 1.5 WHEN 'In Betwn' THEN 1.5 WHEN 'In-Betwn' THEN 1.5 WHEN 'Above' THEN 1.5
  WHEN '2nd' THEN 2 WHEN '2Nd' THEN 2 WHEN 'Second' THEN 2 WHEN '3rd' THEN 3 WHEN '3Rd' THEN 3 WHEN 'Third' THEN 3
  WHEN '4th' THEN 4 WHEN '4Rd' THEN 4 WHEN 'Fourth' THEN 4 WHEN '5th' THEN 5 WHEN 'Fihth' THEN 5 WHEN 'Sixth' THEN 6
  ELSE coalesce(CASE WHEN regexp_full_match(array_to_string(regexp_extract_all(x.l, '[0-9]+(?:\.[0-9]+)?'), ''), '[0-9]+')
                     THEN TRY_CAST(array_to_string(regexp_extract_all(x.l, '[0-9]+(?:\.[0-9]+)?'), '') AS BIGINT)
                     WHEN regexp_full_match(array_to_string(regexp_extract_all(x.l, '[0-9]+(?:\.[0-9]+)?'), ''), '[0-9]+\.[0-9]+')
                     THEN TRY_CAST(split_part(array_to_string(regexp_extract_all(x.l, '[0-9]+(?:\.[0-9]+)?'), ''), '.', 1) AS BIGINT) END, 1) END + 0.01), 0), 3),
                                                   't': coalesce(x.t, 0), 'tp': coalesce(x.t * x.p, 0)}) AS b FROM d)
SELECT _id,
  CAST(coalesce(list_sum(list_transform(list_filter(b, lambda x: x.k = 0), lambda x: x.t)), 0) AS INTEGER) AS baths_0,
  CAST(coalesce(list_sum(list_transform(list_filter(b, lambda x: x.k = 1), lambda x: x.t)), 0) AS INTEGER) AS baths_1,
  CAST(coalesce(list_sum(list_transform(list_filter(b, lambda x: x.k = 2), lambda x: x.t)), 0) AS INTEGER) AS baths_2,
  CAST(coalesce(list_sum(list_transform(list_filter(b, lambda x: x.k = 3), lambda x: x.t)), 0) AS INTEGER) AS baths_3,
  CAST(coalesce(list_sum(list_transform(list_filter(b, lambda x: x.k = 0), lambda x: x.tp)), 0) AS INTEGER) AS pieces_0,
  CAST(coalesce(list_sum(list_transform(list_filter(b, lambda x: x.k = 1), lambda x: x.tp)), 0) AS INTEGER) AS pieces_1,
  CAST(coalesce(list_sum(list_transform(list_filter(b, lambda x: x.k = 2), lambda x: x.tp)), 0) AS INTEGER) AS pieces_2,
  CAST(coalesce(list_sum(list_transform(list_filter(b, lambda x: x.k = 3), lambda x: x.tp)), 0) AS INTEGER) AS pieces_3
FROM e
