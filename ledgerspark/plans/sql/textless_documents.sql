WITH latest AS (
  SELECT file_name, arg_max(doc_id, (ingested_at, doc_id)) AS doc_id, arg_max(text, (ingested_at, doc_id)) AS text,
         max(ingested_at) AS ingested_at, count(*) AS deliveries
  FROM invoice_docs GROUP BY file_name
) SELECT file_name, doc_id, CASE WHEN NOT coalesce(regexp_replace(text, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '', false) THEN 'empty' ELSE 'placeholder' END AS kind
FROM latest WHERE NOT coalesce(regexp_replace(text, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '', false) OR upper(regexp_replace(text, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'INVOICE'
