-- Remark term weights: count over document length times documents over term document count.
WITH d AS (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY _id) = 1),
docs AS (SELECT _id, rmks FROM d WHERE coalesce(length(regexp_replace(rmks, '^\s+|\s+$', '', 'g')), 0) > 0),
terms AS (SELECT _id, unnest(regexp_split_to_array(lower(rmks), '[^\p{L}\p{N}]+')) AS term FROM docs),
kept AS (SELECT * FROM terms WHERE length(term) > 0
         AND term NOT IN ('a', 'an', 'and', 'at', 'by', 'for', 'in', 'is', 'of', 'on', 'or', 'the', 'to', 'with')),
c AS (SELECT _id, term, count(*) AS cnt FROM kept GROUP BY ALL),
l AS (SELECT _id, sum(cnt) AS len FROM c GROUP BY ALL),
f AS (SELECT term, count(*) AS df FROM c GROUP BY ALL)
SELECT c._id, c.term, c.cnt / l.len AS tf, (SELECT count(*) FROM docs) / f.df AS idf,
       c.cnt / l.len * ((SELECT count(*) FROM docs) / f.df) AS tfidf
FROM c JOIN l USING (_id) JOIN f USING (term)
