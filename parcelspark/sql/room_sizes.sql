-- Primary bedroom size and total bedroom size and area from the room list.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
r AS (SELECT _id, list_transform(rms, lambda x: {
    'p': coalesce(lower(x.t) IN ('master', 'primary', 'mbr', 'prim bdrm') OR starts_with(lower(x.t), 'master b') OR starts_with(lower(x.t), 'primary b'), false),
    'b': coalesce((regexp_replace(lower(x.t), '^[0-9]+(nd|rd|th)?', '') <> lower(x.t) AND trim(regexp_replace(lower(x.t), '^[0-9]+(nd|rd|th)?', '')) IN ('br', 'bedroom', 'b/r', 'bedro')) OR regexp_replace(lower(x.t), ' ?[0-9]$', '') IN ('bed', 'bedrom', 'bedroom', 'br'), false)
         AND CASE x.l WHEN 'Bsmt' THEN 0 WHEN 'Basement' THEN 0 WHEN 'Bsmnt' THEN 0 WHEN 'Sub-Bsmt' THEN 0 WHEN 'Lower' THEN 0.5
  WHEN 'Main' THEN 1 WHEN 'Flat' THEN 1 WHEN 'Ground' THEN 1 WHEN 'Loft' THEN 1 WHEN 'M' THEN 1 WHEN 'U' THEN 1 WHEN 'Other' THEN 1
  WHEN 'Unknown' THEN 1 WHEN 'Laundry' THEN 1 WHEN 'Upper' THEN 1.5 WHEN 'In Betwn' THEN 1.5 WHEN 'In-Betwn' THEN 1.5 WHEN 'Above' THEN 1.5
  WHEN '2nd' THEN 2 WHEN '2Nd' THEN 2 WHEN 'Second' THEN 2 WHEN '3rd' THEN 3 WHEN '3Rd' THEN 3 WHEN 'Third' THEN 3
  WHEN '4th' THEN 4 WHEN '4Rd' THEN 4 WHEN 'Fourth' THEN 4 WHEN '5th' THEN 5 WHEN 'Fihth' THEN 5 WHEN 'Sixth' THEN 6
  ELSE coalesce(CASE WHEN regexp_full_match(array_to_string(regexp_extract_all(x.l, '[0-9]+(?:\.[0-9]+)?'), ''), '[0-9]+')
                     THEN TRY_CAST(array_to_string(regexp_extract_all(x.l, '[0-9]+(?:\.[0-9]+)?'), '') AS BIGINT)
                     WHEN regexp_full_match(array_to_string(regexp_extract_all(x.l, '[0-9]+(?:\.[0-9]+)?'), ''), '[0-9]+\.[0-9]+')
                     THEN TRY_CAST(split_part(array_to_string(regexp_extract_all(x.l, '[0-9]+(?:\.[0-9]+)?'), ''), '.', 1) AS BIGINT) END, 1) END >= 1,
    's': coalesce(CASE WHEN isnan(x.w) THEN NULL ELSE x.w END, 0) + coalesce(CASE WHEN isnan(x.h) THEN NULL ELSE x.h END, 0),
    'a': coalesce(CASE WHEN isnan(x.w) THEN NULL ELSE x.w END, 0) * coalesce(CASE WHEN isnan(x.h) THEN NULL ELSE x.h END, 0)}) AS rooms
  FROM d)
SELECT _id,
  coalesce(list_filter(rooms, lambda x: x.p)[-1].s, 0) AS p_size, coalesce(list_filter(rooms, lambda x: x.p)[-1].a, 0) AS p_area,
  coalesce(list_sum(list_transform(list_filter(rooms, lambda x: x.p OR x.b), lambda x: x.s)), 0) AS t_size,
  coalesce(list_sum(list_transform(list_filter(rooms, lambda x: x.p OR x.b), lambda x: x.a)), 0) AS t_area
FROM r
