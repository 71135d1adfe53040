WITH bad AS (
  SELECT DISTINCT batch_no FROM (SELECT batch_no, chunk_id FROM chunk_vectors GROUP BY ALL HAVING count(*) > 1)
), applied AS (
  SELECT * FROM chunk_vectors WHERE batch_no NOT IN (SELECT batch_no FROM bad)
), idx AS (
  SELECT * FROM applied QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY batch_no DESC) = 1
), q AS (
  SELECT question_id, embedding, coalesce(
    CASE WHEN regexp_matches(question, '(?i)INV[-\s]*\d{1,7}') THEN replace(regexp_extract(question, '(?i)INV[-\s]*\d{1,7}', 0), ' ', '-') END,
    CASE WHEN regexp_matches(question, '(?i)invoice[-\s]*(\d{1,7})') THEN 'INV-' || regexp_extract(question, '(?i)invoice[-\s]*(\d{1,7})', 1) END) AS f FROM questions WHERE embedding IS NOT NULL
), cand AS (
  SELECT q.question_id, i.chunk_id, i.invoice_number,
         round_even((1 + list_dot_product(q.embedding::double[], i.embedding::double[]) /
               (sqrt(list_sum(list_transform(q.embedding, lambda x: x::double * x::double))) * sqrt(list_sum(list_transform(i.embedding, lambda x: x::double * x::double))))) / 2, 4) AS score
  FROM q JOIN idx i ON len(q.embedding) = len(i.embedding) AND list_sum(list_transform(i.embedding, lambda x: x::double * x::double)) > 0
  AND (q.f IS NULL OR i.invoice_number = q.f)
), top AS (
  SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id) AS INTEGER) AS rank,
         chunk_id, invoice_number, score FROM cand
), h AS (SELECT t.*, i.chunk_text FROM top t JOIN idx i USING (chunk_id) WHERE t.rank <= 4)
SELECT question_id, CAST(count(*) AS INTEGER) AS hits, string_agg(chunk_text, ' ' ORDER BY rank) AS context,
       string_agg('[Invoice ' || invoice_number || '] ' || chunk_text, chr(10) || chr(10) ORDER BY rank) AS snippets,
       list(chunk_id ORDER BY rank) AS sources
FROM h GROUP BY question_id
