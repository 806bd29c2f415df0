-- Previous and last usable estimate per listing and target, and their relative change.
WITH w AS (SELECT * FROM estimate_writes QUALIFY row_number() OVER (PARTITION BY write_id) = 1),
u AS (SELECT *, row_number() OVER (PARTITION BY _id, target ORDER BY written_at DESC, write_id DESC) AS k FROM w
      WHERE value IS NOT NULL AND NOT isnan(value) AND value <> 0 AND acu IS NOT NULL AND NOT isnan(acu) AND acu <> 0)
SELECT l._id, l.target, p.value AS prev, l.value AS last, l.value / p.value - 1 AS change
FROM u l JOIN u p ON l._id = p._id AND l.target = p.target AND l.k = 1 AND p.k = 2
