SELECT vendor AS raw_vendor, coalesce(CASE WHEN regexp_replace(regexp_replace(vendor, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g') = '' THEN '' ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(regexp_replace(vendor, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '(\pL+|\PL+)'), lambda w: upper(w[1]) || w[2:]), '') END, '') AS clean_vendor, count(*) AS rows FROM extractions GROUP BY vendor
