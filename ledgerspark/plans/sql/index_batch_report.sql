WITH bad AS (
  SELECT DISTINCT batch_no FROM (SELECT batch_no, chunk_id FROM chunk_vectors GROUP BY ALL HAVING count(*) > 1)
), applied AS (
  SELECT * FROM chunk_vectors WHERE batch_no NOT IN (SELECT batch_no FROM bad)
), idx AS (
  SELECT * FROM applied QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY batch_no DESC) = 1
), firsts AS (SELECT chunk_id, min(batch_no) AS b FROM applied GROUP BY chunk_id),
added AS (SELECT b AS batch_no, count(*) AS added FROM firsts GROUP BY b),
sizes AS (SELECT batch_no, count(*) AS rows FROM chunk_vectors GROUP BY batch_no)
SELECT s.batch_no, s.rows, s.batch_no IN (SELECT batch_no FROM bad) AS refused,
       CASE WHEN s.batch_no IN (SELECT batch_no FROM bad) THEN 0 ELSE coalesce(a.added, 0) END AS added,
       CASE WHEN s.batch_no IN (SELECT batch_no FROM bad) THEN 0 ELSE s.rows - coalesce(a.added, 0) END AS replaced
FROM sizes s LEFT JOIN added a USING (batch_no)
