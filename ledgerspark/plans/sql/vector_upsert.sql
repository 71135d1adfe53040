WITH bad AS (
  SELECT DISTINCT batch_no FROM (SELECT batch_no, chunk_id FROM chunk_vectors GROUP BY ALL HAVING count(*) > 1)
), applied AS (
  SELECT * FROM chunk_vectors WHERE batch_no NOT IN (SELECT batch_no FROM bad)
), idx AS (
  SELECT * FROM applied QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY batch_no DESC) = 1
) SELECT chunk_id, invoice_number, chunk_text, embedding, batch_no, indexed_at FROM idx
