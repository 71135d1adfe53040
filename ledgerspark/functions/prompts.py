"""Chat messages for extraction and question answering, as array<struct<role,content>>."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXTRACTION_VERSIONS = ["v1_plain", "v2_descriptions", "v3_example"]
PRODUCTION_EXTRACTION_VERSION = "v2_descriptions"
QA_VERSIONS = ["v1_strict", "v2_strictest"]
PRODUCTION_QA_VERSION = "v2_strictest"

_FIELDS = "vendor, invoice_number, invoice_date, total_amount, currency and line_items"

EXTRACTION_INSTRUCTIONS = {
    "v1_plain": (
        "Read the invoice and return one JSON object with the keys " + _FIELDS + ". "
        "line_items is a list of objects with description and amount. Return JSON only."
    ),
    "v2_descriptions": (
        "You turn invoice text into one JSON object. Keys and their meaning:\n"
        "- vendor: the company that issued the invoice, as written in the header\n"
        "- invoice_number: the identifier of the invoice, for example INV-1234\n"
        "- invoice_date: the issue date as written\n"
        "- total_amount: the amount to be paid, a number without currency or thousands separators\n"
        "- currency: the three-letter ISO code\n"
        "- line_items: a list of objects with description (text) and amount (number)\n"
        "Use null for a value that is not in the text. Return JSON only, no other text."
    ),
    "v3_example": (
        "Extract the invoice fields as one JSON object with the keys " + _FIELDS + ".\n"
        "Example input:\nNORTHWIND SUPPLY LTD\nInvoice No: INV-100\nDate: 2025-01-31\n"
        "- 2 x paper at USD 5.00 = USD 10.00\nTotal Due: USD 10.00\n"
        "Example output:\n"
        '{"vendor": "Northwind Supply Ltd", "invoice_number": "INV-100", "invoice_date": "2025-01-31", '
        '"total_amount": 10.0, "currency": "USD", "line_items": [{"description": "paper", "amount": 10.0}]}\n'
        "Return JSON only."
    ),
}

QA_INSTRUCTIONS = {
    "v1_strict": (
        "Answer the question using only the invoice snippets. If the snippets do not hold the answer, "
        "answer exactly \"I don't know\". Reply as JSON: {\"answer\": ..., \"sources\": [chunk ids], "
        "\"context_found\": true or false}."
    ),
    "v2_strictest": (
        "You answer questions about invoices from the snippets given and from nothing else. Copy numbers "
        "and names exactly as they appear. Never guess a person, a number or a date. When the snippets "
        "do not contain the answer, the answer is exactly \"I don't know\" with no sources. Reply with "
        "JSON only: {\"answer\": ..., \"sources\": [chunk ids], \"context_found\": true or false}."
    ),
}


def message(role: str, content: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def instruction_for(version: Column, table: dict) -> Column:
    """The fixed instruction text of a prompt version column."""
    expr = None
    for name, text in table.items():
        expr = (F.when(version == name, F.lit(text)) if expr is None else expr.when(version == name, F.lit(text)))
    return expr


def extraction_user_content(text: Column) -> Column:
    return F.concat(F.lit("Invoice text:\n"), text)


def extraction_messages(version: Column, text: Column) -> Column:
    """System instruction of the version, then the document text as the user turn."""
    return F.array(message("system", instruction_for(version, EXTRACTION_INSTRUCTIONS)),
                   message("user", extraction_user_content(text)))


def retry_message(error_text: Column) -> Column:
    """The extra user turn of a retry after an invalid first reply."""
    return message("user", F.concat(F.lit("Previous attempt failed with error: "), error_text,
                                    F.lit(". Please correct and return only valid JSON.")))


def qa_user_content(question: Column, snippets: Column) -> Column:
    return F.concat(F.lit("Question: "), question, F.lit("\n\nSnippets:\n"), snippets)


def qa_messages(version: Column, question: Column, snippets: Column) -> Column:
    return F.array(message("system", instruction_for(version, QA_INSTRUCTIONS)),
                   message("user", qa_user_content(question, snippets)))
