from ledgerspark.functions.replies import check_answer_reply, check_invoice_reply, check_label_items, parse_object

GOOD = ('{"vendor": "Acme", "invoice_number": "INV-1", "invoice_date": "2025-01-02", "total_amount": 12.5, '
        '"currency": "USD", "line_items": [{"description": "x", "amount": "12.50"}]}')


def test_valid_reply_inside_prose_and_fences():
    r = check_invoice_reply("Here you go:\n```json\n" + GOOD + "\n```\nanything else?", None)
    assert r["is_valid"] and r["total_amount"] == 12.5 and r["line_items"] == [{"description": "x", "amount": 12.5}]


def test_single_quotes_are_repaired():
    assert check_invoice_reply(GOOD.replace('"', "'"), None)["is_valid"]


def test_repeated_key_keeps_the_last_value():
    r = check_invoice_reply(GOOD[:-1] + ', "vendor": "Later"}', None)
    assert r["is_valid"] and r["vendor"] == "Later"


def test_invalid_replies_have_reasons():
    cases = {
        "truncated": GOOD[:60],
        "two objects": GOOD + " and " + GOOD,
        "null field": GOOD.replace('"INV-1"', "null"),
        "number for a string": GOOD.replace('"INV-1"', "1"),
        "separator in number": GOOD.replace("12.5,", '"1,234.50",'),
        "item without amount": GOOD.replace(', "amount": "12.50"', ""),
        "refusal": "I cannot help with that.",
        "NaN total": GOOD.replace("12.5,", "NaN,"),
        "boolean total": GOOD.replace("12.5,", "true,"),
    }
    for name, reply in cases.items():
        r = check_invoice_reply(reply, None)
        assert not r["is_valid"], name
        assert r["invalid_reason"], name
        assert r["vendor"] is None and r["line_items"] is None, name


def test_failed_call_and_missing_reply():
    assert check_invoice_reply(GOOD, "generation timed out")["invalid_reason"].startswith("model call failed")
    assert check_invoice_reply(None, None)["invalid_reason"] == "no reply"


def test_candidate_without_braces_is_the_whole_text():
    assert parse_object('"just a string"') == "JSON is not an object"


def test_answer_sources_drop_falsy_values_and_keep_order():
    r = check_answer_reply('{"answer": "42", "sources": ["b#1", null, "", 0, false, [], 7, "a#0", {"k": 1}]}', None)
    assert r == {"parsed": True, "answer": "42", "sources": ["b#1", "7", "a#0", '{"k":1}']}


def test_answer_that_is_not_a_string_is_a_refusal():
    assert check_answer_reply('{"answer": 12, "sources": "x"}', None) == {"parsed": True, "answer": "I don't know", "sources": []}
    assert check_answer_reply(None, None)["parsed"] is False
    assert check_answer_reply('{"answer": "x"}', "boom")["answer"] == "I don't know"


def test_label_items():
    assert check_label_items('[{"description": "a", "amount": 1}]') == {"parsed": True, "items": [{"description": "a", "amount": 1.0}]}
    assert check_label_items("[]") == {"parsed": True, "items": []}
    for bad in ["[{'description': 'a'}]", "not json", '{"a": 1}', '[{"description": "a", "amount": "1"}]', None]:
        assert check_label_items(bad) == {"parsed": False, "items": []}


def test_no_reply_fails_the_job(spark):
    # Replies made up for the test: a huge number, half a surrogate pair and very deep nesting.
    from ledgerspark.functions import replies

    fields = '"vendor": "A", "invoice_number": "1", "invoice_date": "", "currency": "USD", "line_items": []'
    odd = ['{%s, "total_amount": %s}' % (fields, "9" * 401), '{%s, "total_amount": 1e999}' % fields,
           '{%s, "total_amount": 1, "answer": "\\ud83d"}' % fields, '{"answer": %s' % ("[" * 100_000 + "]" * 100_000 + "}")]
    df = spark.createDataFrame([(i, r, None) for i, r in enumerate(odd)], "id int, reply string, error string")
    rows = df.select("id", replies.invoice_reply("reply", "error").alias("i"), replies.answer_reply("reply", "error").alias("a")).collect()
    assert [r.i.is_valid for r in rows] == [False] * 4 and all(r.i.invalid_reason for r in rows)
    assert [r.a.answer for r in rows] == [replies.REFUSAL] * 4
