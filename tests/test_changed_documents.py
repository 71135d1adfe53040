"""Model replies asked for once, folders that are watched, and invoices of any layout; all texts are made up."""

import json

from ledgerspark.functions.replies import check_label_items
from ledgerspark.operators import extraction, statistics


def record(total=5.0):
    return json.dumps({"vendor": "Acme", "invoice_number": "INV-1", "invoice_date": "2025-01-15", "total_amount": total,
                       "currency": "USD", "line_items": []})


class Batched:
    """Answers lists of conversations; a text with 'broken' fails every call that it is in."""

    def __call__(self, messages):
        if any("broken" in m["content"] for m in messages):
            raise RuntimeError("made-up failure")
        return record()

    def generate_batch(self, conversations):
        assert conversations == sorted(conversations, key=lambda c: len(c[-1]["content"]))
        return [self(c) for c in conversations]


def batched():
    return Batched()


def refusing():
    def model(messages):
        raise AssertionError("asked again")
    return model


DOCS = "file_name string, text string"


def test_invoices_of_any_layout(spark):
    item = "- 3 x red\tpaint at EUR 1.000,00 = EUR 3.000,00"
    cases = {
        f"Farbe AG\nSubtotal EUR 1,00\nGrand Total:\tEUR 1.866,69.\nno. 97795-INV\nIssued 27.07.2025; due 1/1/2026\n{item}\n- no item":
            ("Farbe AG", "INV-97795", "2025-07-27", 1866.69, "EUR", [("red\tpaint", 3000.0)]),
        "A\nBALANCE due GBP 13,082.48\nDocument 2025/INV/12\nDate of issue: Jul 27, 2025": ("A", "INV-12", "2025-07-27", 13082.48, "GBP", []),
        "B\nTotal $1,866\nRef #7/INV. INV-8\nIssued 31 February 2025": ("B", "INV-7", "", 1866.0, "USD", []),
        "C\nTotals USD 5\nSubtotal USD 6\nIssued 7/4/2025": ("C", "", "2025-07-04", 0.0, "", []),
    }
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(cases)] + [("blank", " \n")], DOCS)
    got = {r.source_file: (*list(r)[1:6], [tuple(i) for i in r.line_items]) for r in extraction.extract_any_layout(docs).collect()}
    assert got == {str(i): want for i, want in enumerate(cases.values())}


def test_double_payments_ignore_spelling_but_not_amounts(spark):
    rows = [("b", "Acme Ltd", "INV-7", 5.0, "USD", 5.0), ("a", "ACME-ltd.", "7", 5.0, "USD", 5.0), ("c", "Acme Ltd", "INV-7", 6.0, "USD", 6.0),
            ("d", "", "INV-7", 5.0, "USD", 5.0), ("e", "", "INV-7", 5.0, "USD", 5.0), ("f", None, None, None, None, None)]
    clean = spark.createDataFrame(rows, "source_file string, vendor string, invoice_number string, total_amount double, currency string, total_amount_usd double")
    assert sorted(tuple(r) for r in statistics.double_payments(clean).collect()) == [("a", "a", 2, "7", 5.0), ("b", "a", 2, "INV-7", 5.0)]


def test_spend_per_item(spark):
    items = "array<struct<description:string,amount:double>>"
    rows = [("a", 2.0, [("Red  paint ", 1.0), ("red paint", -3.0), None, (None, None)]), ("b", 1.0, [("RED PAINT", 5.0)]), ("c", 1.0, None)]
    got = {tuple(r) for r in statistics.item_spend(spark.createDataFrame(rows, f"source_file string, rate double, line_items {items}")).collect()}
    assert got == {("red paint", 1.0, 3, 2), ("", 0.0, 1, 1)}


def test_odd_labels_are_not_parsed_but_never_fail():
    for text in ["[" * 100_000, '[{"description": "x", "amount": 1' + "0" * 400 + "}]", '[{"description": "\\ud83d", "amount": 1}]', "{}", None]:
        assert check_label_items(text) == {"parsed": False, "items": []}
    assert check_label_items('[{"description": "x", "amount": 2}]') == {"parsed": True, "items": [{"description": "x", "amount": 2.0}]}
