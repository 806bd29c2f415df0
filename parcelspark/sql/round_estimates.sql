-- Estimates rounded to each target's step; outside the target's range gives 0.
WITH w AS (SELECT * FROM estimate_writes QUALIFY row_number() OVER (PARTITION BY write_id) = 1),
r AS (SELECT * FROM (VALUES ('value_m1', 1000, 20000, 10000000), ('sp_m1', 1000, 20000, 10000000),
                            ('rent_m1', 100, 100, 100000), ('bltYr_m1', 1, 1800, 2024), ('sqft_m1', 1, 150, 100000))
      AS t(target, step, lo, hi)),
x AS (SELECT w.write_id, w.target, CASE WHEN isnan(w.value) THEN NULL ELSE w.value END AS v, r.step, r.lo, r.hi
      FROM w LEFT JOIN r ON w.target = r.target)
SELECT write_id, target,
       CASE WHEN v IS NULL OR step IS NULL THEN NULL
            WHEN round_even(v / step, 0) * step BETWEEN lo AND hi THEN round_even(v / step, 0) * step
            ELSE 0.0 END AS rounded
FROM x
