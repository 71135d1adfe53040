WITH latest AS (
  SELECT file_name, arg_max(doc_id, (ingested_at, doc_id)) AS doc_id, arg_max(text, (ingested_at, doc_id)) AS text,
         max(ingested_at) AS ingested_at, count(*) AS deliveries
  FROM invoice_docs GROUP BY file_name
), t AS (SELECT file_name, text FROM latest WHERE coalesce(regexp_replace(text, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '', false))
SELECT file_name, min(file_name) OVER (PARTITION BY text) AS first_file, count(*) OVER (PARTITION BY text) AS group_size
FROM t QUALIFY count(*) OVER (PARTITION BY text) > 1
