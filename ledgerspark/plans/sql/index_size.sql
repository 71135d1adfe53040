WITH bad AS (
  SELECT DISTINCT batch_no FROM (SELECT batch_no, chunk_id FROM chunk_vectors GROUP BY ALL HAVING count(*) > 1)
), applied AS (
  SELECT * FROM chunk_vectors WHERE batch_no NOT IN (SELECT batch_no FROM bad)
), idx AS (
  SELECT * FROM applied QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY batch_no DESC) = 1
)
SELECT count(*) AS chunks, count(DISTINCT invoice_number) AS invoices, count(*) FILTER (WHERE list_sum(list_transform(embedding, lambda x: x::double * x::double)) = 0) AS zero_vectors,
       (SELECT count(DISTINCT batch_no) FROM chunk_vectors) - (SELECT count(*) FROM bad) AS batches_applied, (SELECT count(*) FROM bad) AS batches_refused
FROM idx
