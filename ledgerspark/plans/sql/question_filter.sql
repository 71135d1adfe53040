SELECT question_id, coalesce(
    CASE WHEN regexp_matches(question, '(?i)INV[-\s]*\d{1,7}') THEN replace(regexp_extract(question, '(?i)INV[-\s]*\d{1,7}', 0), ' ', '-') END,
    CASE WHEN regexp_matches(question, '(?i)invoice[-\s]*(\d{1,7})') THEN 'INV-' || regexp_extract(question, '(?i)invoice[-\s]*(\d{1,7})', 1) END) AS invoice_number FROM questions
