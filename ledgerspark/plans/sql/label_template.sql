SELECT '' AS invoice_number, '' AS vendor, '' AS invoice_date, '' AS total_amount, '' AS currency, '' AS line_items, file_name AS source_file
FROM (SELECT DISTINCT file_name FROM invoice_docs) ORDER BY file_name LIMIT 20
