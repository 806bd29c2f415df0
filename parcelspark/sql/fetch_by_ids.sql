-- Current listing rows named by score requests (ids trimmed, case kept).
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1)
SELECT _id, city, lp, _mt FROM d
WHERE _id IN (SELECT regexp_replace(_id, '^\s+|\s+$', '', 'g') FROM score_requests)
