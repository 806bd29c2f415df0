-- Clean listing table: one row per id with NaN and blank text as null (selected columns).
SELECT DISTINCT ON (_id) _id, onD, CASE WHEN isnan(lp) THEN NULL ELSE lp END AS lp, CASE WHEN isnan(sp) THEN NULL ELSE sp END AS sp,
  CASE WHEN coalesce(length(regexp_replace(city, '^\s+|\s+$', '', 'g')), 0) > 0 THEN city END AS city,
  CASE WHEN coalesce(length(regexp_replace(rmks, '^\s+|\s+$', '', 'g')), 0) > 0 THEN rmks END AS rmks
FROM listings WHERE coalesce(length(regexp_replace(_id, '^\s+|\s+$', '', 'g')), 0) > 0
