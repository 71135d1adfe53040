import datetime as dt

from pyspark.sql import functions as F

from ledgerspark.operators import documents, evaluation, extraction
from ledgerspark.plans import jobs

# Four made-up invoice texts of the failure analysis: a scanned cover, a clean
# one, one with a European decimal total and one whose total follows '$'.
HARD_CASES = [
    ("scanned.pdf", "INVOICE"),
    ("clean.pdf", "NORTHWIND SUPPLY LTD\nInvoice No: INV-100\nDate: 12 March 2025\nGrand Total: USD 1,250.00\n"),
    ("greedy.pdf", "Acme Widgets\nBilling ID: INV-7\nDate of issue: 01 June 2026\nPlease remit GBP 13,082.48 in GBP.\n"),
    ("dollar.pdf", "Blue Ocean Ltd\r\nInvoice # INV-55\r\nAmount Due: $4,834.27\r\n"),
]


def docs(spark):
    return spark.createDataFrame([(i, f, t, None, 1) for i, (f, t) in enumerate(HARD_CASES)],
                                 "doc_id long, file_name string, text string, ingested_at timestamp_ntz, deliveries long")


def test_fallback_patterns_on_hard_cases(spark):
    got = {r.source_file: r for r in extraction.regex_extract(docs(spark)).collect()}
    assert "scanned.pdf" in got
    assert got["clean.pdf"].invoice_number == "INV-100" and got["clean.pdf"].currency == "USD"
    assert got["clean.pdf"].invoice_date == "12 March 2025" and got["clean.pdf"].total_amount == 250.0
    assert got["greedy.pdf"].total_amount == 82.48 and got["greedy.pdf"].currency == "GBP"
    assert got["dollar.pdf"].vendor == "Blue Ocean Ltd" and got["dollar.pdf"].total_amount == 0.0


def test_reply_path_choice(spark):
    good = ('{"vendor": "V", "invoice_number": "N", "invoice_date": "D", "total_amount": 1, "currency": "USD", '
            '"line_items": []}')
    replies = spark.createDataFrame([
        ("clean.pdf", "v2_descriptions", 1, good, None),
        ("greedy.pdf", "v2_descriptions", 1, "not json", None),
        ("greedy.pdf", "v2_descriptions", 2, good, None),
        ("dollar.pdf", "v2_descriptions", 1, None, "generation timed out"),
    ], "file_name string, prompt_version string, attempt int, reply string, error string")
    validated = extraction.validate_replies(replies)
    got = {r.source_file: r.extraction_path for r in extraction.extract_invoices(docs(spark), validated).collect()}
    assert got == {"clean.pdf": "llm", "greedy.pdf": "retry", "dollar.pdf": "fallback", "scanned.pdf": "fallback"}


def test_agreement_grades_blank_text_low(spark):
    d = docs(spark).unionByName(spark.createDataFrame([(9, "blank.pdf", "  ", None, 1)], docs(spark).schema))
    ex = extraction.regex_extract(d).withColumn("line_items", F.array().cast("array<struct<description:string,amount:double>>"))
    got = {r.source_file: r for r in evaluation.extraction_agreement(d, ex).collect()}
    assert got["blank.pdf"].confidence == "low" and not got["blank.pdf"].vendor_agree
    assert got["clean.pdf"].confidence == "high"
    trust = {r.source_file: (r.chosen, r.manual_review) for r in evaluation.trust_or_fallback(evaluation.extraction_agreement(d, ex)).collect()}
    assert trust["blank.pdf"] == ("regex", True) and trust["clean.pdf"] == ("llm", False)


class FlakyModel:
    """Made-up model for the test: fails on texts with 'Acme', answers the rest with JSON."""

    def __call__(self, messages):
        user = messages[1]["content"]
        if "Acme" in user and len(messages) == 2:
            return "sorry, no JSON"
        if "Blue Ocean" in user:
            raise RuntimeError("model crashed")
        return ('{"vendor": "X", "invoice_number": "1", "invoice_date": "d", "total_amount": 2, "currency": "USD", '
                '"line_items": []}')


def flaky():
    return FlakyModel()


def test_document_upserts_are_idempotent_and_keep_the_latest(spark, tmp_path):
    schema = "doc_id long, file_name string, text string, ingested_at timestamp_ntz"
    jan, feb, old = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1), dt.datetime(2024, 1, 1)
    first = spark.createDataFrame([(1, "a.pdf", "old", jan), (2, "b.pdf", "b", jan)], schema)
    late = spark.createDataFrame([(3, "a.pdf", "new", feb), (4, "a.pdf", "older", old)], schema)
    root = str(tmp_path / "documents")
    jobs.upsert_documents(spark, first, root)
    want = {("a.pdf", 3, "new", 3), ("b.pdf", 2, "b", 1)}
    for _ in range(2):
        table = jobs.upsert_documents(spark, late, root)
        assert {(r.file_name, r.doc_id, r.text, r.deliveries) for r in table.collect()} == want
