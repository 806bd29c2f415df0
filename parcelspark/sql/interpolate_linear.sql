-- Gaps in each listing's estimate history filled by straight lines over positions.
WITH w AS (SELECT * FROM estimate_writes QUALIFY row_number() OVER (PARTITION BY write_id) = 1),
p AS (SELECT write_id, _id, target, CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
        row_number() OVER (PARTITION BY _id, target ORDER BY written_at, write_id) AS pos FROM w),
q AS (SELECT *,
  last_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY _id, target ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
  last_value(v IGNORE NULLS) OVER (PARTITION BY _id, target ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
  first_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY _id, target ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np,
  first_value(v IGNORE NULLS) OVER (PARTITION BY _id, target ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM p)
SELECT write_id, _id, target,
  CASE WHEN v IS NOT NULL THEN v
       WHEN pv IS NOT NULL AND nv IS NOT NULL THEN round_even(pv + (nv - pv) * (pos - pp) / (np - pp), 0)
       ELSE coalesce(pv, nv) END AS value_i
FROM q
