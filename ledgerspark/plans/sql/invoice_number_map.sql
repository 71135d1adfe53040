SELECT replace(source_file, '.pdf', '') AS stem, min_by(invoice_number, source_file) AS invoice_number
FROM reviewed_invoices GROUP BY 1
