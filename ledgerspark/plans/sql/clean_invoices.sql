WITH ex AS (
  SELECT * FROM extractions QUALIFY row_number() OVER (PARTITION BY source_file) = 1
), norm AS (
  SELECT source_file, coalesce(CASE WHEN regexp_replace(regexp_replace(vendor, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g') = '' THEN '' ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(regexp_replace(vendor, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '(\pL+|\PL+)'), lambda w: upper(w[1]) || w[2:]), '') END, '') AS vendor, invoice_number, coalesce(strftime(coalesce(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(invoice_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '\d{1,2} \pL+ \d{4}') THEN try_strptime(regexp_replace(regexp_replace(invoice_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '%d %B %Y')::date END, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(invoice_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '\d{1,2} \pL+ \d{4}') THEN try_strptime(regexp_replace(regexp_replace(invoice_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '%d %b %Y')::date END, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(invoice_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(regexp_replace(regexp_replace(invoice_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '%Y-%m-%d')::date END, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(invoice_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(regexp_replace(invoice_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '%m/%d/%Y')::date END), '%Y-%m-%d'), regexp_replace(invoice_date, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS invoice_date,
         total_amount, currency AS raw_currency, line_items
  FROM ex
), kept AS (
  SELECT * FROM norm
  QUALIFY row_number() OVER (PARTITION BY vendor, invoice_number, invoice_date, total_amount, raw_currency ORDER BY source_file) = 1
), rt AS (
  SELECT currency, first(rate_to_usd ORDER BY line_no DESC) AS rate_to_usd FROM exchange_rates GROUP BY currency
), clean AS (
  SELECT k.invoice_number, k.vendor, k.invoice_date, k.total_amount, regexp_replace(upper(k.raw_currency), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS currency,
         k.total_amount * coalesce(rt.rate_to_usd, 1.0) AS total_amount_usd, k.source_file,
         (k.total_amount IS NULL OR k.total_amount = 0 OR NOT coalesce(regexp_replace(k.raw_currency, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '', false) OR k.vendor = '') AS flag_failed,
         coalesce(len(k.line_items) > 0 AND abs(coalesce(list_sum(list_transform(k.line_items, lambda i: coalesce(i.amount, 0.0))), 0.0) - k.total_amount) > 0.01, false) AS flag_line_total_mismatch,
         k.line_items, k.raw_currency, coalesce(rt.rate_to_usd, 1.0) AS rate, rt.rate_to_usd IS NOT NULL AS known
  FROM kept k LEFT JOIN rt ON rt.currency = regexp_replace(upper(k.raw_currency), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
), dated AS (
  SELECT *, (CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(invoice_date, '%Y-%m-%d')::date END) AS d FROM clean WHERE (CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(invoice_date, '%Y-%m-%d')::date END) IS NOT NULL
), vspend AS (
  SELECT vendor, coalesce(sum(total_amount_usd), 0.0) AS spend_usd, count(*) AS invoices FROM dated WHERE vendor <> '' GROUP BY vendor
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY spend_usd DESC, vendor) AS INTEGER) AS rank, vendor, spend_usd, invoices FROM vspend
), months AS (
  SELECT date_trunc('month', d) AS m, coalesce(sum(total_amount_usd), 0.0) AS spend_usd, count(*) AS invoices FROM dated GROUP BY 1
), grid AS (
  SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::date AS m FROM months HAVING count(*) > 0
), monthly AS (
  SELECT last_day(g.m) AS month_end, coalesce(mo.spend_usd, 0.0) AS spend_usd, coalesce(mo.invoices, 0) AS invoices
  FROM grid g LEFT JOIN months mo ON mo.m = g.m
)
SELECT invoice_number, vendor, invoice_date, total_amount, currency, total_amount_usd, source_file, flag_failed, flag_line_total_mismatch, line_items FROM clean
