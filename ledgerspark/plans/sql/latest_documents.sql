WITH latest AS (
  SELECT file_name, arg_max(doc_id, (ingested_at, doc_id)) AS doc_id, arg_max(text, (ingested_at, doc_id)) AS text,
         max(ingested_at) AS ingested_at, count(*) AS deliveries
  FROM invoice_docs GROUP BY file_name
) SELECT * FROM latest
