WITH p AS (SELECT file_name, page_no, any_value(page_text) AS page_text FROM doc_pages GROUP BY file_name, page_no),
t AS (SELECT file_name, regexp_replace(coalesce(string_agg(page_text, chr(10) ORDER BY page_no) FILTER (WHERE page_text IS NOT NULL AND page_text <> ''), ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS text,
             count(*) AS n_pages FROM p GROUP BY file_name)
SELECT file_name, text, text = '' AS is_scanned, n_pages FROM t
