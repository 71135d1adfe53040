WITH ex AS (SELECT * FROM extractions QUALIFY row_number() OVER (PARTITION BY source_file) = 1),
f AS (SELECT source_file, (total_amount IS NULL OR total_amount = 0) AS flag_missing_total,
             NOT coalesce(regexp_replace(currency, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '', false) AS flag_missing_currency, coalesce(CASE WHEN regexp_replace(regexp_replace(vendor, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g') = '' THEN '' ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(regexp_replace(vendor, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '(\pL+|\PL+)'), lambda w: upper(w[1]) || w[2:]), '') END, '') = '' AS flag_missing_vendor FROM ex)
SELECT *, flag_missing_total OR flag_missing_currency OR flag_missing_vendor AS flag_failed FROM f
