"""Explicit schemas of every input and output table (no schema inference)."""

from pyspark.sql import types as T

LINE_ITEM = T.StructType([
    T.StructField("description", T.StringType()),
    T.StructField("amount", T.DoubleType()),
])
LINE_ITEMS = T.ArrayType(LINE_ITEM)
LINE_ITEMS_DDL = "array<struct<description:string,amount:double>>"

MESSAGE = T.StructType([T.StructField("role", T.StringType()), T.StructField("content", T.StringType())])
MESSAGES = T.ArrayType(MESSAGE)

VECTOR = T.ArrayType(T.FloatType())

INVOICE_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

DOC_PAGES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("page_text", T.StringType()),
    T.StructField("parsed_at", T.TimestampNTZType()),
])

MODEL_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("prompt_version", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("input_tokens", T.IntegerType()),
    T.StructField("output_tokens", T.IntegerType()),
    T.StructField("latency_ms", T.IntegerType()),
    T.StructField("replied_at", T.TimestampNTZType()),
])

REVIEWED_INVOICES = T.StructType([
    T.StructField("invoice_number", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("line_items", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

EXTRACTIONS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("invoice_number", T.StringType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("line_items", LINE_ITEMS),
    T.StructField("extraction_path", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

EXCHANGE_RATES = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("rate_to_usd", T.DoubleType()),
    T.StructField("line_no", T.IntegerType()),
])

QUESTIONS = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("expected_phrase", T.StringType()),
    T.StructField("answerable", T.StringType()),
    T.StructField("embedding", VECTOR),
    T.StructField("asked_at", T.TimestampNTZType()),
])

ANSWER_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("question_id", T.LongType()),
    T.StructField("prompt_version", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("replied_at", T.TimestampNTZType()),
])

CHUNK_VECTORS = T.StructType([
    T.StructField("chunk_id", T.StringType()),
    T.StructField("invoice_number", T.StringType()),
    T.StructField("chunk_text", T.StringType()),
    T.StructField("embedding", VECTOR),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("indexed_at", T.TimestampNTZType()),
])

DOCUMENT_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

QUESTION_CHUNKS = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("chunk_id", T.StringType()),
    T.StructField("labelled_at", T.TimestampNTZType()),
])

#: Rows of a stored index: what a write brought, if a build of documents wrote it, if it removes the id, and for updates
#: the last write that they had read.
INDEX_ROWS = T.StructType([*CHUNK_VECTORS.fields, T.StructField("built", T.BooleanType()), T.StructField("removed", T.BooleanType()),
                           T.StructField("as_of", T.LongType())])

TABLES = {
    "invoice_docs": INVOICE_DOCS,
    "doc_pages": DOC_PAGES,
    "model_replies": MODEL_REPLIES,
    "reviewed_invoices": REVIEWED_INVOICES,
    "extractions": EXTRACTIONS,
    "exchange_rates": EXCHANGE_RATES,
    "questions": QUESTIONS,
    "answer_replies": ANSWER_REPLIES,
    "chunk_vectors": CHUNK_VECTORS,
    "document_files": DOCUMENT_FILES,
    "question_chunks": QUESTION_CHUNKS,
}

# The fields of one extracted invoice, in output order.
INVOICE_FIELDS = ["vendor", "invoice_number", "invoice_date", "total_amount", "currency", "line_items"]
