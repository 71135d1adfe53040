WITH latest AS (
  SELECT file_name, arg_max(doc_id, (ingested_at, doc_id)) AS doc_id, arg_max(text, (ingested_at, doc_id)) AS text,
         max(ingested_at) AS ingested_at, count(*) AS deliveries
  FROM invoice_docs GROUP BY file_name
)
SELECT file_name AS source_file, regexp_replace(regexp_extract(text, '(?m)^(.+)$', 1), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS vendor,
       regexp_replace(regexp_extract(text, '(?:Billing\s*ID|Invoice\s*(?:#|No|Number))\s*[:\-\s]+\s*([A-Za-z0-9\-]+)', 1), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS invoice_number,
       regexp_replace(regexp_extract(text, 'Date\s*(?:of issue|issued)?\s*[:\-\s]+\s*([\d]{1,2}[\s\w]*[\d]{4})', 1), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS invoice_date,
       coalesce(TRY_CAST(replace(regexp_extract(text, '(?:Grand\s*Total|Total\s*Due|Please\s*remit|Amount\s*Due)[\s:\w]*([\d,]+\.?\d{0,2})', 1), ',', '') AS DOUBLE), 0.0) AS total_amount,
       regexp_replace(CASE WHEN regexp_extract(text, '(?:Grand\s*Total|Total\s*Due|Please\s*remit)[\s:\w]*([A-Z]{3})', 1) <> '' THEN regexp_extract(text, '(?:Grand\s*Total|Total\s*Due|Please\s*remit)[\s:\w]*([A-Z]{3})', 1) ELSE regexp_extract(rtrim(text, chr(10)), '([A-Z]{3})\s*[\d,]+\.?\d{0,2}\s*$', 1) END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS currency
FROM latest WHERE coalesce(regexp_replace(text, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '', false)
