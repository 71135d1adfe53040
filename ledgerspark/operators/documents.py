"""Document intake: current version per file, page assembly, text checks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import has_text, strip
from ledgerspark.session import ship_package

DOCUMENT_COLUMNS = ["file_name", "doc_id", "text", "ingested_at", "deliveries"]


def latest_documents(deliveries: DataFrame) -> DataFrame:
    """One row per file_name: the delivery with the greatest (ingested_at, doc_id).

    ``max_by`` is a partial aggregate, so each map task keeps one row per file
    before the shuffle; a file delivered many times costs one row per task.
    """
    latest = deliveries.groupBy("file_name").agg(
        F.max_by(F.struct("doc_id", "text", "ingested_at"), F.struct("ingested_at", "doc_id")).alias("v"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return latest.select("file_name", "v.doc_id", "v.text", "v.ingested_at", "deliveries")


def first_documents(deliveries: DataFrame) -> DataFrame:
    """One row per file_name: its first delivery, by (ingested_at, doc_id)."""
    first = deliveries.groupBy("file_name").agg(
        F.min_by(F.struct("doc_id", "text", "ingested_at"), F.struct("ingested_at", "doc_id")).alias("v"))
    return first.select("file_name", "v.*")


def settled_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each delivery once, however often it was added."""
    return deliveries.dropDuplicates(["doc_id"])


def current_text_documents(docs: DataFrame) -> DataFrame:
    """Current documents whose text holds a non-white-space character."""
    return docs.filter(has_text("text"))


def assemble_pages(pages: DataFrame) -> DataFrame:
    """One text per file from parser pages.

    Repeated pages count once; null and empty pages are skipped (blank pages
    are kept), pages are joined in page order with one newline and the result
    is stripped. ``is_scanned`` marks files without a text layer.
    """
    distinct_pages = pages.groupBy("file_name", "page_no").agg(F.first("page_text").alias("page_text"))
    per_file = distinct_pages.groupBy("file_name").agg(
        F.array_sort(F.collect_list(F.struct("page_no", "page_text"))).alias("pages"),
    )
    kept = F.filter("pages", lambda p: p["page_text"].isNotNull() & (p["page_text"] != ""))
    text = strip(F.array_join(F.transform(kept, lambda p: p["page_text"]), "\n"))
    return per_file.select(
        "file_name",
        text.alias("text"),
        (text == "").alias("is_scanned"),
        F.size("pages").cast("bigint").alias("n_pages"),
    )


def textless_documents(docs: DataFrame) -> DataFrame:
    """Current documents with no usable text: 'empty' (only white space) or 'placeholder' ('INVOICE')."""
    kind = (F.when(~has_text("text"), F.lit("empty"))
            .when(F.upper(strip("text")) == "INVOICE", F.lit("placeholder")))
    return docs.select("file_name", "doc_id", kind.alias("kind")).filter(F.col("kind").isNotNull())


def duplicate_texts(docs: DataFrame) -> DataFrame:
    """Files whose text is an exact copy of another file's text.

    Only a 256-bit digest and the file name are shuffled to find candidate
    groups; texts are compared exactly only for those candidates.
    """
    with_text = current_text_documents(docs).select("file_name", "text", F.sha2("text", 256).alias("h"))
    repeated = with_text.groupBy("h").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("h")
    cand = with_text.join(repeated, "h", "left_semi")
    groups = cand.groupBy("h", "text").agg(
        F.min("file_name").alias("first_file"), F.count(F.lit(1)).alias("group_size"))
    return (cand.join(groups.filter("group_size > 1"), ["h", "text"])
            .select("file_name", "first_file", F.col("group_size").cast("bigint")))


def _smallest_names(n: int):
    """mapInPandas body: the ``n`` smallest distinct file names of one partition (and null if present)."""
    def run(batches):
        best: list[str] = []
        has_null = False
        for pdf in batches:
            names = pdf["file_name"]
            has_null = has_null or bool(names.isna().any())
            best = sorted(set(best).union(names.dropna().unique()))[:n]
        yield pd.DataFrame({"file_name": pd.Series(([None] if has_null else []) + best, dtype=object)})
    return run


def label_template(docs: DataFrame, n: int = 20) -> DataFrame:
    """Blank labelling sheet for the first ``n`` file names in string order.

    Each partition first keeps only its ``n`` smallest distinct names, so the
    global distinct and sort see at most ``n`` rows per partition instead of
    every delivery; the first ``n`` overall are always among them. Python
    string order is code point order, the same as Spark's UTF-8 byte order.
    """
    ship_package(docs.sparkSession)
    candidates = docs.select("file_name").mapInPandas(_smallest_names(n), "file_name string")
    first = candidates.distinct().orderBy("file_name").limit(n)
    blank = F.lit("")
    return first.select(
        blank.alias("invoice_number"), blank.alias("vendor"), blank.alias("invoice_date"),
        blank.alias("total_amount"), blank.alias("currency"), blank.alias("line_items"),
        F.col("file_name").alias("source_file"),
    )
