-- Tax as a float and street number as an integer by the token rules.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
t AS (SELECT _id, tax, regexp_extract_all(tax, '[0-9]+(?:\.[0-9]+)?') AS tt,
             array_to_string(regexp_extract_all(tax, '[0-9]+(?:\.[0-9]+)?'), '') AS tj,
             array_to_string(regexp_extract_all(st_num, '[0-9]+(?:\.[0-9]+)?'), '') AS sj FROM d)
SELECT _id,
  CASE WHEN tax IS NULL OR len(tt) = 0 THEN NULL WHEN regexp_full_match(tj, '[0-9]+') THEN TRY_CAST(tj AS DOUBLE)
       ELSE TRY_CAST(tt[1] AS DOUBLE) END AS tax_n,
  CASE WHEN regexp_full_match(sj, '[0-9]+') THEN TRY_CAST(sj AS BIGINT)
       WHEN regexp_full_match(sj, '[0-9]+\.[0-9]+') THEN TRY_CAST(split_part(sj, '.', 1) AS BIGINT) END AS st_num_n
FROM t
