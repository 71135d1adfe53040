WITH bad AS (
  SELECT DISTINCT batch_no FROM (SELECT batch_no, chunk_id FROM chunk_vectors GROUP BY ALL HAVING count(*) > 1)
), idx AS (
  SELECT * FROM chunk_vectors WHERE batch_no NOT IN (SELECT batch_no FROM bad)
  QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY batch_no DESC) = 1
), cosine AS (
  SELECT q.question_id, i.chunk_id,
         round_even((1 + list_dot_product(q.embedding::double[], i.embedding::double[]) /
               (sqrt(list_sum(list_transform(q.embedding, lambda x: x::double * x::double))) * sqrt(list_sum(list_transform(i.embedding, lambda x: x::double * x::double))))) / 2, 4) AS score
  FROM questions q JOIN idx i ON q.embedding IS NOT NULL AND len(q.embedding) = len(i.embedding)
   AND list_sum(list_transform(i.embedding, lambda x: x::double * x::double)) > 0
), tokens AS (
  SELECT chunk_id, regexp_extract_all(lower(chunk_text), '[\p{L}\p{Nd}]+') AS words FROM idx
), size AS (
  SELECT count(*) AS n, avg(len(words)) AS mean_length FROM tokens
), posting AS (
  SELECT chunk_id, word, count(*) AS f, any_value(length) AS length
  FROM (SELECT chunk_id, len(words) AS length, unnest(words) AS word FROM tokens) GROUP BY chunk_id, word
), holding AS (
  SELECT word, count(*) AS n FROM posting GROUP BY word
), asked AS (
  SELECT DISTINCT question_id, unnest(regexp_extract_all(lower(question), '[\p{L}\p{Nd}]+')) AS word FROM questions
), common AS (
  SELECT question_id, chunk_id,
         round(sum(ln(1 + (s.n - h.n + 0.5) / (h.n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / s.mean_length)), 6) AS score
  FROM asked JOIN posting USING (word) JOIN holding h USING (word) CROSS JOIN size s GROUP BY question_id, chunk_id
), listed AS (
  SELECT question_id, chunk_id, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id) AS place FROM cosine QUALIFY place <= 50
  UNION ALL
  SELECT question_id, chunk_id, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id) AS place FROM common WHERE score > 0 QUALIFY place <= 50
), merged AS (
  SELECT question_id, chunk_id, sum(1 / (60 + place)) AS score FROM listed GROUP BY question_id, chunk_id
)
SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, chunk_id) AS INTEGER) AS rank,
       chunk_id, invoice_number, score
FROM merged JOIN idx USING (chunk_id) QUALIFY rank <= 4
