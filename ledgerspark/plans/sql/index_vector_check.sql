WITH mode AS (SELECT len(embedding) AS l FROM chunk_vectors GROUP BY 1 ORDER BY count(*) DESC, l LIMIT 1),
r AS (SELECT chunk_id, batch_no, indexed_at,
  CASE WHEN list_sum(list_transform(embedding, lambda x: x::double * x::double)) = 0 THEN 'zero'
       WHEN len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
       WHEN len(embedding) <> (SELECT l FROM mode) THEN 'length' END AS reason FROM chunk_vectors)
SELECT * FROM r WHERE reason IS NOT NULL
