"""Named jobs over a folder of workload tables.

Each job takes a session and the folder holding the Parquet tables, runs one
unit of work a data team schedules (writing its tables where the job writes
any) and returns the result as a DataFrame. Written tables go to a new run
folder under the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions import prompts
from ledgerspark.operators import (answering, cells, cleaning, documents, evaluation, extraction, index, inference,
                                   knn, statistics, word_search)
from ledgerspark.schemas import INDEX_ROWS, INVOICE_DOCS
from ledgerspark.session import run_dir
from ledgerspark.sources import files, store
from ledgerspark.sources.store import materialize
from ledgerspark.sources.tables import read_table

log = logging.getLogger("ledgerspark")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- cleaning

def clean_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None, full: bool = False) -> DataFrame:
    """Clean the extraction table, write it, log input and output row counts, return it."""
    extractions = _t(spark, tables_dir, "extractions")
    rates = _t(spark, tables_dir, "exchange_rates")
    seen = Observation("clean_input")
    counted = extractions.observe(seen, F.count(F.lit(1)).alias("input_rows"))
    out_dir = out_dir or run_dir(spark, "clean_invoices")
    written = materialize(cleaning.clean_invoices_full(counted, rates), out_dir)
    log.info("clean_invoices: %s input rows, %s output rows written to %s",
             seen.get.get("input_rows"), written.count(), out_dir)
    return written if full else written.select(*cleaning.CLEAN_COLUMNS)


def clean_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalise, flag, deduplicate, convert and reconcile extractions; written table."""
    return clean_table(spark, tables_dir)


def vendor_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.vendor_names(_t(spark, tables_dir, "extractions"))


def normalise_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.normalise_dates(_t(spark, tables_dir, "extractions"))


def rate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.rate_table(_t(spark, tables_dir, "exchange_rates"))


def invoice_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.invoice_flags(_t(spark, tables_dir, "extractions"))


def duplicate_invoice_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.duplicate_invoice_groups(_t(spark, tables_dir, "extractions"))


def _clean_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_invoices_full(_t(spark, tables_dir, "extractions"), _t(spark, tables_dir, "exchange_rates"))


def quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.quality_counts(_t(spark, tables_dir, "extractions"), _clean_full(spark, tables_dir))


def failed_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.failed_sample(_clean_full(spark, tables_dir))


def line_total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.line_total_mismatches(_clean_full(spark, tables_dir))


def currency_rates_applied(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.currency_rates_applied(_clean_full(spark, tables_dir))


def vendor_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.vendor_quality(_clean_full(spark, tables_dir))


def clean_invoices_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the clean table as CSV, line items as JSON text; return the export as read back."""
    out = run_dir(spark, "clean_invoices_csv")
    clean = cleaning.clean_invoices(_t(spark, tables_dir, "extractions"), _t(spark, tables_dir, "exchange_rates"))
    files.write_csv(clean, out)
    columns = [T.StructField(f.name, T.StringType() if f.name == "line_items" else f.dataType) for f in clean.schema]
    return files.read_csv(spark, out, T.StructType(columns))


# -------------------------------------------------------------- statistics

def _dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.dated(_clean_full(spark, tables_dir))


def spend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean table and the five side tables; return the one-row summary."""
    out = run_dir(spark, "spend_report")
    clean = clean_table(spark, tables_dir, os.path.join(out, "clean_invoices"))
    rows = statistics.dated(clean)
    monthly = materialize(statistics.spend_per_month(rows), os.path.join(out, "spend_per_month"))
    materialize(statistics.spend_per_vendor(rows), os.path.join(out, "spend_per_vendor"))
    materialize(statistics.top_vendors(rows), os.path.join(out, "top_vendors"))
    materialize(statistics.month_over_month(monthly), os.path.join(out, "month_over_month"))
    materialize(statistics.spend_outliers(rows), os.path.join(out, "spend_outliers"))
    return statistics.spend_summary(clean)


def spend_per_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.spend_per_vendor(_dated(spark, tables_dir))


def top_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.top_vendors(_dated(spark, tables_dir))


def vendor_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.vendor_chart(_dated(spark, tables_dir))


def spend_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.spend_per_month(_dated(spark, tables_dir))


def spend_after_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = cleaning.clean_with_first_seen(_t(spark, tables_dir, "extractions"), _t(spark, tables_dir, "exchange_rates"))
    return statistics.spend_after_close(statistics.dated(clean))


def month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.month_over_month(statistics.spend_per_month(_dated(spark, tables_dir)))


def peak_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.peak_month(statistics.spend_per_month(_dated(spark, tables_dir)))


def spend_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.spend_outliers(_dated(spark, tables_dir))


def spend_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.spend_median_approx(_dated(spark, tables_dir))


def vendor_month_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.vendor_month_spend(_dated(spark, tables_dir))


def item_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.item_spend(_dated(spark, tables_dir))


def double_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices among the extracted documents that cleaning kept twice because of their spelling; written for review."""
    clean = cleaning.clean_invoices(extract_invoices(spark, tables_dir), _t(spark, tables_dir, "exchange_rates"))
    return materialize(statistics.double_payments(materialize(clean, run_dir(spark, "clean_invoices"))), run_dir(spark, "double_payments"))


# --------------------------------------------------------------- documents

def _deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "invoice_docs")


def _current_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.latest_documents(_deliveries(spark, tables_dir))


def upsert_documents(spark: SparkSession, deliveries: DataFrame, table_root: str) -> DataFrame:
    """Add deliveries to the document table at ``table_root``; return its current documents.

    Only the deliveries are written. One added before, also in an earlier run, counts once.
    """
    store.add(deliveries.select(*INVOICE_DOCS.fieldNames()), table_root)
    return documents.latest_documents(documents.settled_deliveries(store.read_added(spark, table_root, INVOICE_DOCS)))


def latest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all deliveries into a new document table keyed by file_name; return it."""
    return upsert_documents(spark, _deliveries(spark, tables_dir), run_dir(spark, "documents"))


def document_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assemble parser pages into one text per file and write the text table."""
    pages = _t(spark, tables_dir, "doc_pages")
    return materialize(documents.assemble_pages(pages), run_dir(spark, "document_text"))


def textless_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.textless_documents(_current_docs(spark, tables_dir))


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.duplicate_texts(_current_docs(spark, tables_dir))


def label_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the blank labelling sheet as CSV with a header; return it."""
    sheet = documents.label_template(_deliveries(spark, tables_dir))
    out = run_dir(spark, "label_template")
    sheet.coalesce(1).write.mode("overwrite").option("header", True).csv(out)
    return sheet


# -------------------------------------------------------------- extraction

def _validated(spark: SparkSession, tables_dir: str, versions=None) -> DataFrame:
    """Latest reply per (file, version, attempt), validated and written once."""
    latest = extraction.latest_replies(_t(spark, tables_dir, "model_replies"))
    if versions:
        latest = latest.filter(F.col("prompt_version").isin(versions))
    return materialize(extraction.validate_replies(latest), run_dir(spark, "validated_replies"))


def regex_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.regex_extract(_current_docs(spark, tables_dir))


def reply_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every reply; the table with reasons is written, the typed fields returned."""
    checked = materialize(extraction.reply_validation(_t(spark, tables_dir, "model_replies")),
                          run_dir(spark, "reply_validation"))
    return checked.drop("invalid_reason")


def latest_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.latest_replies(_t(spark, tables_dir, "model_replies")).drop(
        "input_tokens", "output_tokens", "latency_ms")


def inference_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.inference_usage(extraction.latest_replies(_t(spark, tables_dir, "model_replies")))


def _extractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    version = prompts.PRODUCTION_EXTRACTION_VERSION
    return extraction.extract_invoices(_current_docs(spark, tables_dir), _validated(spark, tables_dir, [version]), version)


def extract_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract one record per current document (reply, retry or regex) and write the table."""
    return materialize(_extractions(spark, tables_dir), run_dir(spark, "extractions"))


def extract_any_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete invoice records of the current documents by patterns for any layout; written table."""
    return materialize(extraction.extract_any_layout(_current_docs(spark, tables_dir)), run_dir(spark, "any_layout"))


def extraction_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.extraction_prompts(_current_docs(spark, tables_dir))


def retry_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    version = prompts.PRODUCTION_EXTRACTION_VERSION
    return extraction.retry_prompts(_current_docs(spark, tables_dir), _validated(spark, tables_dir, [version]))


def extraction_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.extraction_outcomes(_extractions(spark, tables_dir))


def docs_to_top_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and replies through extraction and cleaning to the five largest vendors."""
    extracted = extract_invoices(spark, tables_dir)
    clean = cleaning.clean_invoices_full(extracted, _t(spark, tables_dir, "exchange_rates"))
    return statistics.top_vendors(statistics.dated(clean))


def document_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write what became of every current document; log the number of documents per status."""
    docs = materialize(_current_docs(spark, tables_dir), run_dir(spark, "current_documents"))
    version = prompts.PRODUCTION_EXTRACTION_VERSION
    extracted = materialize(extraction.extract_invoices(docs, _validated(spark, tables_dir, [version]), version),
                            run_dir(spark, "extractions"))
    table = materialize(cleaning.document_status(docs, extracted), run_dir(spark, "document_status"))
    for row in table.groupBy("status").count().collect():  # five statuses at most
        log.info("document_status: %s documents are %s", row["count"], row["status"])
    return table


def live_extract(spark: SparkSession, tables_dir: str, model_factory, prompt=inference.production_prompt) -> DataFrame:
    """Extract every current document with a supplied model: first pass, retry of invalid replies, regex fallback."""
    out = run_dir(spark, "live_extract")
    return materialize(inference.extract_with_model(_current_docs(spark, tables_dir), model_factory, out, prompt), f"{out}/table")


def extract_changed_documents(spark: SparkSession, tables_dir: str, model_factory, prompt=inference.production_prompt) -> DataFrame:
    """Extract every file's first delivery, then the current documents, asking the model only for what it hasn't answered."""
    out, deliveries = run_dir(spark, "extract_changed"), _deliveries(spark, tables_dir)
    for name, docs in [("first", documents.first_documents(deliveries)), ("current", documents.latest_documents(deliveries))]:
        records = materialize(inference.extract_with_model(docs, model_factory, f"{out}/{name}", prompt, f"{out}/replies"), f"{out}/{name}/table")
    return records


def document_pages_from_files(spark: SparkSession, tables_dir: str, parser_factory=files.form_feed_pages,
                              extension: str = "txt") -> DataFrame:
    """Parse the files of the document folder into pages and write them; log how many files are unreadable."""
    documents_only = _t(spark, tables_dir, "document_files").filter(F.endswith("file_name", F.lit(f".{extension}")))
    pages = materialize(files.parse_files(documents_only, parser_factory), run_dir(spark, "document_pages"))
    if unreadable := pages.filter("page_no = 1 AND page_text IS NULL").count():
        log.warning("%s document files have an unreadable first page", unreadable)
    return pages


def extract_document_files(spark: SparkSession, tables_dir: str, model_factory, parser_factory=files.form_feed_pages,
                           prompt=inference.production_prompt) -> DataFrame:
    """From document files to invoice records: parse, assemble texts, extract with a supplied model; written table."""
    out = run_dir(spark, "extract_document_files")
    texts = materialize(documents.assemble_pages(document_pages_from_files(spark, tables_dir, parser_factory)), f"{out}/texts")
    if scanned := texts.filter("is_scanned").count():
        log.warning("%s document files have no text and give no record; they are marked is_scanned in %s/texts", scanned, out)
    return materialize(inference.extract_with_model(texts, model_factory, out, prompt), f"{out}/table")


# -------------------------------------------------------------- evaluation

def truth_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.truth_items(_t(spark, tables_dir, "reviewed_invoices"))


def _labelled_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = extraction.extraction_frame(_current_docs(spark, tables_dir),
                                        _validated(spark, tables_dir, prompts.EXTRACTION_VERSIONS),
                                        prompts.EXTRACTION_VERSIONS)
    return evaluation.labelled_extractions(truth_items(spark, tables_dir), frame)


def line_item_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.line_item_matches(_labelled_pairs(spark, tables_dir))


def _comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.truth_comparison(_labelled_pairs(spark, tables_dir), _t(spark, tables_dir, "reviewed_invoices"))


def truth_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _comparison(spark, tables_dir)


def prompt_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the extraction prompt versions against the labels and write the score table."""
    scores = evaluation.prompt_scores(_comparison(spark, tables_dir))
    return materialize(scores, run_dir(spark, "prompt_scores"))


def _agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model versus regex extraction; the current documents are written once, as both sides read them."""
    docs = materialize(_current_docs(spark, tables_dir), run_dir(spark, "current_documents"))
    version = prompts.PRODUCTION_EXTRACTION_VERSION
    extracted = extraction.extract_invoices(docs, _validated(spark, tables_dir, [version]), version)
    return evaluation.extraction_agreement(docs, extracted)


def extraction_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare model and regex extraction per document; write the side-by-side failure table."""
    table = materialize(_agreement(spark, tables_dir), run_dir(spark, "extraction_agreement"))
    return table.select(*evaluation.AGREEMENT_COLUMNS)


def trust_or_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.trust_or_fallback(_agreement(spark, tables_dir))


def failure_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the failure analysis table (extractions side by side, agreement, trust decision) as CSV; return it."""
    out = run_dir(spark, "failure_table")
    table = materialize(evaluation.failure_table(_agreement(spark, tables_dir)), f"{out}/table")
    files.write_csv(table, f"{out}/csv")
    return table


# ------------------------------------------------------------------ index

def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "chunk_vectors")


def stored_index(spark: SparkSession, index_root: str, invoices: DataFrame | None = None) -> DataFrame:
    """The last stored row of every id in the index at ``index_root``, without removed ids.

    With ``invoices`` (invoice_number), only their rows; of what ``compact_index`` wrote, only their buckets are read.
    """
    rows = store.read_added(spark, f"{index_root}/index", INDEX_ROWS, invoices, counts_as="coalesce(as_of, write_no)")
    current = index.settled_chunks(rows).filter("NOT removed")
    return current if invoices is None else current.join(invoices, "invoice_number", "left_semi")


def read_index(spark: SparkSession, index_root: str, invoices: DataFrame | None = None) -> DataFrame:
    """The current rows of the index at ``index_root``, or those of some ``invoices`` (invoice_number)."""
    return stored_index(spark, index_root, invoices).select(*index.INDEX_COLUMNS)


def compact_index(spark: SparkSession, index_root: str, buckets: int = 256) -> None:
    """Write the current rows of the index in buckets of their invoice number, for later reads to start from."""
    store.compact(spark, f"{index_root}/index", INDEX_ROWS, index.settled_chunks, key="invoice_number", buckets=buckets)


def _index_rows(rows: DataFrame, built: bool, removed="false", as_of: int | None = None) -> DataFrame:
    marked = rows.withColumn("built", F.lit(built)).withColumn("removed", F.expr(removed)).withColumn("as_of", F.lit(as_of).cast("long"))
    return marked.select(*INDEX_ROWS.fieldNames())


def apply_index_batches(spark: SparkSession, batches: DataFrame, index_root: str, writer: str | None = None,
                        batch: int | None = None) -> None:
    """Add the accepted batches to the index at ``index_root`` as one write, and the numbers of the refused ones beside it."""
    applied, refused = index.accepted_batches(batches)
    refused = store.add(refused, f"{index_root}/refused", writer, batch)
    if n := refused.count():
        log.warning("%s index batches hold a chunk_id more than once and are refused; see %s/refused", n, index_root)
    store.add(_index_rows(applied, built=False), f"{index_root}/index", writer, batch)


def vector_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every index batch to a new index; report refused batches."""
    root = run_dir(spark, "vector_index")
    apply_index_batches(spark, _batches(spark, tables_dir), root)
    return read_index(spark, root)


def _current_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replayed index, written once so that every search path of a job reads it instead of replaying again."""
    return materialize(index.vector_upsert(_batches(spark, tables_dir))[0], run_dir(spark, "current_index"))


def index_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index.index_batch_report(_batches(spark, tables_dir))


def index_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    batches = _batches(spark, tables_dir)
    current, refused = index.vector_upsert(batches)
    return index.index_size(current, batches, refused)


def index_vector_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unsearchable index rows into their own table; return them."""
    return materialize(index.index_vector_check(_batches(spark, tables_dir)), run_dir(spark, "quarantine"))


def invoice_number_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index.invoice_number_map(_t(spark, tables_dir, "reviewed_invoices"))


def chunk_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index.chunk_documents(_current_docs(spark, tables_dir), invoice_number_map(spark, tables_dir))


def _unique_chunks(spark: SparkSession, docs: DataFrame, numbers: DataFrame) -> DataFrame:
    """The documents' chunks for an index, written once. Ids that occur more than once are reported and left out."""
    chunks = materialize(index.chunk_documents(docs, numbers), run_dir(spark, "chunks"))
    report = run_dir(spark, "repeated-chunk-ids")
    repeated = materialize(chunks.groupBy("chunk_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), report)
    if n := repeated.count():
        log.warning("%s chunk ids occur more than once in this build and are not indexed; they are listed in %s", n, report)
    return chunks.join(repeated, "chunk_id", "left_anti").select("chunk_id", "invoice_number", "chunk_text")


def _now_indexed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("batch_no", F.lit(0)).withColumn("indexed_at", F.localtimestamp().cast("timestamp_ntz"))


def add_build(spark: SparkSession, docs: DataFrame, numbers: DataFrame, index_root: str, embed_factory) -> DataFrame:
    """Chunk, embed (in batches) and upsert ``docs`` into the index at ``index_root``; return the upserted rows.

    They replace the rows of their ids, whoever wrote those. All other rows of the index stay.
    """
    embedded = inference.embed_column(_unique_chunks(spark, docs, numbers), "chunk_text", embed_factory)
    return store.add(_index_rows(_now_indexed(embedded), built=True), f"{index_root}/index").select(
        "chunk_id", "invoice_number", "chunk_text", "embedding")


def build_index(spark: SparkSession, tables_dir: str, index_root: str, embed_factory=inference.hashing_embedder_384) -> DataFrame:
    """Upsert the chunks of all current documents into the index at ``index_root``; see ``add_build``."""
    return add_build(spark, _current_docs(spark, tables_dir), invoice_number_map(spark, tables_dir), index_root, embed_factory)


def update_index(spark: SparkSession, docs: DataFrame, numbers: DataFrame, index_root: str,
                 embed_factory=inference.hashing_embedder_384) -> DataFrame:
    """Bring the index at ``index_root`` up to date with ``docs``: chunk_id, invoice_number, chunk_text and change.

    Only new and changed chunks are embedded. Chunks of an earlier build that
    the documents no longer have are removed and listed in the log's folder.
    Rows that others write meanwhile are never replaced. A second update from
    the same documents leaves the same index.
    """
    as_of = max((w.number for w in store.writes(spark, f"{index_root}/index") if w.data), default=0)
    before = index.settled_chunks(store.read_added(spark, f"{index_root}/index", INDEX_ROWS).filter(F.col("write_no") <= as_of))
    out = run_dir(spark, "index_update")
    changes = materialize(index.index_changes(before.filter("NOT removed"), _unique_chunks(spark, docs, numbers)), f"{out}/changes")
    fresh = inference.embed_column(changes.filter("change IN ('new', 'changed')").select("chunk_id", "new.*"), "chunk_text", embed_factory)
    # Rows that came otherwise and that the documents bring too belong to the build from now on, with the vectors they have.
    taken_over = changes.filter("change = 'unchanged' AND NOT old.built").select("chunk_id", "new.*", "old.embedding")
    removed = materialize(changes.filter("change = 'removed'").select("chunk_id", "old.invoice_number", "old.chunk_text", "old.embedding"),
                          f"{out}/removed")
    if n := removed.count():
        log.warning("%s chunks are no longer in the documents and leave the index; they are listed in %s/removed", n, out)
    rows = fresh.unionByName(taken_over).withColumn("gone", F.lit(False)).unionByName(removed.withColumn("gone", F.lit(True)))
    store.add(_index_rows(_now_indexed(rows), built=True, removed="gone", as_of=as_of), f"{index_root}/index")
    now = F.coalesce("new", F.struct("old.invoice_number", "old.chunk_text"))
    return changes.filter("change != 'removed'").select("chunk_id", now.alias("now"), "change").select("chunk_id", "now.*", "change")


def refresh_index(spark: SparkSession, tables_dir: str, embed_factory=inference.hashing_embedder_384) -> DataFrame:
    """Fill an index from delivered batches and from the first delivery of every file, then update it to the current documents."""
    root, numbers = run_dir(spark, "refreshed_index"), invoice_number_map(spark, tables_dir)
    apply_index_batches(spark, _batches(spark, tables_dir), root)
    add_build(spark, documents.first_documents(_deliveries(spark, tables_dir)), numbers, root, embed_factory)
    return update_index(spark, _current_docs(spark, tables_dir), numbers, root, embed_factory)


def build_chunk_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_index(spark, tables_dir, run_dir(spark, "chunk_index"))


def embed_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed every chunk text and question text with the offline hashing embedder."""
    chunks = chunk_documents(spark, tables_dir).select(F.lit("chunk").alias("kind"), F.col("chunk_id").alias("id"),
                                                       F.col("chunk_text").alias("text"))
    questions = _t(spark, tables_dir, "questions").select(
        F.lit("question").alias("kind"), F.col("question_id").cast("string").alias("id"), F.col("question").alias("text"))
    return inference.embed_column(chunks.unionByName(questions), "text", inference.hashing_embedder_384)


# --------------------------------------------------------------- retrieval

def _questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "questions")


def question_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answering.question_filter(_questions(spark, tables_dir))


def _hits(spark: SparkSession, tables_dir: str, filtered: bool = True) -> DataFrame:
    return answering.topk(_questions(spark, tables_dir), _current_index(spark, tables_dir), filtered=filtered)


def vector_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hits(spark, tables_dir, filtered=False)


def vector_topk_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hits(spark, tables_dir)


def search_named_invoices(spark: SparkSession, questions: DataFrame, index_root: str) -> DataFrame:
    """The four best chunks of the invoice that a question names, for the questions that name one.

    Reads only the buckets of those invoices, and what was written to the index since it was compacted.
    """
    named = answering.question_filter(questions).filter("invoice_number IS NOT NULL")
    current = read_index(spark, index_root, named.select("invoice_number"))
    return answering.topk(questions.join(named, "question_id", "left_semi"), current)


def named_invoice_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill an index from the delivered batches, compact it, and search the invoices that questions name in their buckets."""
    root = run_dir(spark, "index_in_buckets")
    apply_index_batches(spark, _batches(spark, tables_dir), root)
    compact_index(spark, root)
    return search_named_invoices(spark, _questions(spark, tables_dir), root)


def vector_topk_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return knn.approx_topk(_questions(spark, tables_dir), _current_index(spark, tables_dir))


def vector_topk_by_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of ``vector_topk`` from an index written in cells, of which each question searches only those that can matter."""
    root = run_dir(spark, "index_cells")
    cells.build_cells(_current_index(spark, tables_dir), root)
    return cells.cell_topk(_questions(spark, tables_dir), root)


def hybrid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best chunks per question by words and meaning together."""
    return word_search.hybrid_topk(_questions(spark, tables_dir), _current_index(spark, tables_dir))


def unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answering.unanswered_questions(_questions(spark, tables_dir), _current_index(spark, tables_dir))


def retrieval_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the search over the whole index and the one within the named invoice; write the score table."""
    questions, labels = _questions(spark, tables_dir), _t(spark, tables_dir, "question_chunks")
    current = _current_index(spark, tables_dir)
    scores = [answering.retrieval_scores(questions, labels, answering.topk(questions, current, filtered=filtered))
              .select(F.lit(name).alias("search"), "*") for name, filtered in [("all", False), ("filtered", True)]]
    return materialize(scores[0].unionByName(scores[1]), run_dir(spark, "retrieval_scores"))


def search_documents(spark: SparkSession, tables_dir: str, embed_factory=inference.hashing_embedder_384) -> DataFrame:
    """Index the current documents, then find the four best chunks per question text in the index as written."""
    root = run_dir(spark, "document_search")
    build_index(spark, tables_dir, root, embed_factory)
    current = materialize(read_index(spark, root), f"{root}/current")
    questions = materialize(answering.embed_questions(_questions(spark, tables_dir), embed_factory), f"{root}/questions")
    hits = answering.with_texts(answering.topk(questions, current, filtered=False), current)
    return hits.select("question_id", "rank", "chunk_id", "invoice_number", "chunk_text", "score")


def _context(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _current_index(spark, tables_dir)
    hits = answering.with_texts(answering.topk(_questions(spark, tables_dir), current), current)
    return answering.qa_context(materialize(hits, run_dir(spark, "hits")))


def qa_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _context(spark, tables_dir).select("question_id", "hits", "context", "snippets", "sources")


def qa_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answering.qa_prompts(_questions(spark, tables_dir), _context(spark, tables_dir))


# ---------------------------------------------------------------------- QA

def answer_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answering.answer_parse(_questions(spark, tables_dir), _t(spark, tables_dir, "answer_replies"))


def _guarded(spark: SparkSession, tables_dir: str, versions=prompts.QA_VERSIONS) -> DataFrame:
    questions = _questions(spark, tables_dir)
    parsed = answering.answer_parse(questions, _t(spark, tables_dir, "answer_replies"), versions)
    return answering.person_guard(questions, parsed)


def person_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _guarded(spark, tables_dir).select("question_id", "prompt_version", "asks_person", "refuse")


def answer_faithfulness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answering.answer_faithfulness(_guarded(spark, tables_dir), _context(spark, tables_dir))


def _final(spark: SparkSession, tables_dir: str, versions) -> DataFrame:
    return answering.final_answers(_guarded(spark, tables_dir, versions), _context(spark, tables_dir))


def answer_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final answers with the production QA prompt; a failed call is a refusal row."""
    return _final(spark, tables_dir, [prompts.PRODUCTION_QA_VERSION]).drop("prompt_version")


def _qa_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answering.qa_hits(_questions(spark, tables_dir), _final(spark, tables_dir, prompts.QA_VERSIONS))


def qa_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _qa_hits(spark, tables_dir)


def qa_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score both QA prompt versions and write the score table."""
    return materialize(answering.qa_scores(_qa_hits(spark, tables_dir)), run_dir(spark, "qa_scores"))


def live_answers(spark: SparkSession, tables_dir: str, model_factory, prompt=answering.production_prompt) -> DataFrame:
    """Answer every question with a supplied model over the current index."""
    return answering.answer_with_model(_questions(spark, tables_dir), _current_index(spark, tables_dir), model_factory,
                                       run_dir(spark, "live_answers"), prompt)


def documents_to_answers(spark: SparkSession, tables_dir: str, model_factory, embed_factory=inference.hashing_embedder_384,
                         prompt=answering.production_prompt) -> DataFrame:
    """Index the current documents, then answer every question from them with a supplied model."""
    root = run_dir(spark, "documents_to_answers")
    build_index(spark, tables_dir, root, embed_factory)
    current = materialize(read_index(spark, root), f"{root}/current")
    questions = materialize(answering.embed_questions(_questions(spark, tables_dir), embed_factory), f"{root}/questions")
    return answering.answer_with_model(questions, current, model_factory, f"{root}/answers", prompt)
