WITH latest AS (
  SELECT file_name, arg_max(doc_id, (ingested_at, doc_id)) AS doc_id, arg_max(text, (ingested_at, doc_id)) AS text,
         max(ingested_at) AS ingested_at, count(*) AS deliveries
  FROM invoice_docs GROUP BY file_name
), m AS (
  SELECT replace(source_file, '.pdf', '') AS stem, min_by(invoice_number, source_file) AS invoice_number FROM reviewed_invoices GROUP BY 1
), d AS (
  SELECT l.file_name, coalesce(m.invoice_number, regexp_replace(l.file_name, '\.[^.]*$', '')) AS invoice_number,
         regexp_replace(regexp_replace(l.text, '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
  FROM latest l LEFT JOIN m ON m.stem = regexp_replace(l.file_name, '\.[^.]*$', '')
), c AS (
  SELECT file_name, invoice_number, s, regexp_replace(substring(t, s * 450 + 1, 500), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS chunk_text
  FROM d, LATERAL (SELECT unnest(range(0, CAST(ceil(length(t) / 450.0) AS BIGINT))) AS s) WHERE length(t) > 0
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY s) - 1 AS INTEGER) AS chunk_no FROM c WHERE chunk_text <> ''
)
SELECT file_name, chunk_no, invoice_number || '#' || chunk_no AS chunk_id, invoice_number, chunk_text FROM k
