"""Cleaning of extracted invoices: normalise, flag, deduplicate, convert, reconcile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import DATE_FORMATS, normalise_date, parse_date
from ledgerspark.functions.text import has_text, title_case, upper_strip
from ledgerspark.operators.joins import join_small

CLEAN_COLUMNS = [
    "invoice_number", "vendor", "invoice_date", "total_amount", "currency", "total_amount_usd",
    "source_file", "flag_failed", "flag_line_total_mismatch", "line_items",
]
DEDUP_KEY = ["vendor", "invoice_number", "invoice_date", "total_amount", "currency"]


def vendor_names(extractions: DataFrame) -> DataFrame:
    """Every raw vendor spelling with its clean form and row count."""
    return (extractions.groupBy(F.col("vendor").alias("raw_vendor"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_vendor", title_case("raw_vendor").alias("clean_vendor"), "rows"))


def normalise_dates(extractions: DataFrame) -> DataFrame:
    """Every raw date text with its ISO form, whether it parsed, and its row count."""
    return (extractions.groupBy(F.col("invoice_date").alias("raw_date"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_date", normalise_date("raw_date").alias("clean_date"),
                    parse_date("raw_date", DATE_FORMATS).isNotNull().alias("parsed"), "rows"))


def rate_table(rates: DataFrame) -> DataFrame:
    """One USD rate per currency code as written: the row with the greatest line_no wins."""
    return (rates.groupBy("currency")
            .agg(F.max_by("rate_to_usd", "line_no").alias("rate_to_usd")))


def missing_flags(df: DataFrame, vendor_col: str = "vendor") -> dict:
    """Column expressions of the three missing-field flags of raw extraction fields."""
    return {
        "flag_missing_total": F.col("total_amount").isNull() | (F.col("total_amount") == 0),
        "flag_missing_currency": ~has_text("currency"),
        "flag_missing_vendor": title_case(vendor_col) == "",
    }


def invoice_flags(extractions: DataFrame) -> DataFrame:
    """Missing total, currency and vendor flags per source_file."""
    one = extractions.dropDuplicates(["source_file"])
    flags = missing_flags(one)
    return one.select(
        "source_file", *[v.alias(k) for k, v in flags.items()],
        (flags["flag_missing_total"] | flags["flag_missing_currency"] | flags["flag_missing_vendor"]).alias("flag_failed"),
    )


def normalised_keys(extractions: DataFrame, *more: str) -> DataFrame:
    """Extraction rows with clean vendor and date, raw currency for the dedup key, and the columns ``more``."""
    return extractions.select(
        "source_file",
        title_case("vendor").alias("vendor"),
        "invoice_number",
        normalise_date("invoice_date").alias("invoice_date"),
        "total_amount",
        "currency",
        "line_items",
        *more,
    )


def keep_first_per_key(normalised: DataFrame, *more: F.Column) -> DataFrame:
    """One row per dedup key: the one with the smallest source_file.

    A grouped ``min`` over ``struct(source_file, line_items)`` is a partial
    aggregate: every map task reduces its rows to one per key before the
    shuffle, so a hot key (one blank-vendor scan group holding a large share
    of all rows) costs one row per task, not one task holding the group.
    Identical repeated rows collapse here as well. Nulls group together.
    ``more``: aggregates over all rows of a key, kept beside the row.
    """
    return (normalised.groupBy(*DEDUP_KEY)
            .agg(F.min(F.struct("source_file", "line_items")).alias("k"), *more)
            .select("*", "k.source_file", "k.line_items").drop("k"))


def items_sum(items) -> F.Column:
    """Sum of line item amounts, a null amount counting 0."""
    return F.aggregate(items, F.lit(0.0), lambda acc, x: acc + F.coalesce(x["amount"], F.lit(0.0)))


def with_checks(kept: DataFrame) -> DataFrame:
    """Deduplicated rows with flag_failed (total, currency or vendor missing) and flag_line_total_mismatch."""
    items = F.col("line_items")
    mismatch = (F.coalesce(F.size(items), F.lit(0)) > 0) & (F.abs(items_sum(items) - F.col("total_amount")) > 0.01)
    return kept.select(
        "*",
        (F.col("total_amount").isNull() | (F.col("total_amount") == 0)
         | ~has_text("currency") | (F.col("vendor") == "")).alias("flag_failed"),
        F.coalesce(mismatch, F.lit(False)).alias("flag_line_total_mismatch"))


def finish_clean(kept: DataFrame, rates: DataFrame, *more: str) -> DataFrame:
    """Flags, USD conversion and line-total check on deduplicated rows; ``more`` names columns to keep.

    Keeps the raw currency (``raw_currency``), the applied rate and whether
    the rate table knows the code, for reports built on the clean table.
    """
    flagged = with_checks(kept).withColumn("raw_currency", F.col("currency")).withColumn("currency", upper_strip("currency"))
    table = rate_table(rates).withColumnRenamed("rate_to_usd", "_rate")
    joined = join_small(flagged, table, "currency", "left", max_rows=100_000)
    return joined.select(
        "*",
        F.coalesce(F.col("_rate"), F.lit(1.0)).alias("rate"),
        F.col("_rate").isNotNull().alias("known"),
    ).select(
        "invoice_number", "vendor", "invoice_date", "total_amount", "currency",
        (F.col("total_amount") * F.col("rate")).alias("total_amount_usd"),
        "source_file", "flag_failed",
        "flag_line_total_mismatch",
        "line_items", "raw_currency", "rate", "known", *more,
    )


def clean_invoices_full(extractions: DataFrame, rates: DataFrame) -> DataFrame:
    """The clean table with the helper columns raw_currency, rate and known."""
    return finish_clean(keep_first_per_key(normalised_keys(extractions)), rates)


def clean_with_first_seen(extractions: DataFrame, rates: DataFrame) -> DataFrame:
    """The clean table with ``known_at``, when the first extraction of each dedup key was made."""
    kept = keep_first_per_key(normalised_keys(extractions, "extracted_at"), F.min("extracted_at").alias("known_at"))
    return finish_clean(kept, rates, "known_at")


def document_status(docs: DataFrame, extractions: DataFrame) -> DataFrame:
    """What became of every document: 'no_text', 'duplicate', 'failed', 'mismatch' or 'clean', the first that applies.

    ``docs``: file_name; ``extractions``: one record per file. A duplicate
    names the file kept in its place. The kept rows are one per dedup key, so
    a key holding many records is large on one side of the join only, which
    adaptive execution splits.
    """
    records = normalised_keys(extractions, "extraction_path").drop("line_items")
    kept = with_checks(keep_first_per_key(normalised_keys(extractions))).select(
        F.struct(*DEDUP_KEY).alias("key"), F.col("source_file").alias("kept"), "flag_failed", "flag_line_total_mismatch")
    judged = records.select("source_file", "extraction_path", F.struct(*DEDUP_KEY).alias("key")).join(kept, "key")
    duplicate = F.col("source_file") != F.col("kept")
    j = docs.select("file_name").join(judged, F.col("file_name") == F.col("source_file"), "left")
    status = (F.when(F.col("source_file").isNull(), "no_text").when(duplicate, "duplicate")
              .when(F.col("flag_failed"), "failed").when(F.col("flag_line_total_mismatch"), "mismatch").otherwise("clean"))
    return j.select("file_name", status.alias("status"), "extraction_path", F.when(duplicate, F.col("kept")).alias("kept_file"))


def clean_invoices(extractions: DataFrame, rates: DataFrame) -> DataFrame:
    """Clean invoice table: one row per dedup key, flagged and converted to USD."""
    return clean_invoices_full(extractions, rates).select(*CLEAN_COLUMNS)


def duplicate_invoice_groups(extractions: DataFrame) -> DataFrame:
    """Dedup keys extracted under two or more files, the file kept and copies dropped."""
    norm = normalised_keys(extractions)
    groups = norm.groupBy(*DEDUP_KEY).agg(
        F.min("source_file").alias("kept_source_file"),
        F.count_distinct("source_file").alias("files"),
    ).filter("files > 1")
    return groups.select("kept_source_file", *DEDUP_KEY, (F.col("files") - 1).cast("bigint").alias("copies"))


def quality_counts(extractions: DataFrame, clean_full: DataFrame) -> DataFrame:
    """Row counters of one cleaning run and quality counters of its output."""
    inputs = extractions.agg(F.count(F.lit(1)).alias("input_rows"),
                             F.count_distinct("source_file").alias("distinct_rows")).first()
    outputs = clean_full.agg(
        F.lit(inputs["input_rows"]).cast("bigint").alias("input_rows"),
        F.lit(inputs["distinct_rows"]).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("output_rows"),
        F.count_if("flag_failed").alias("flagged_failed"),
        F.count_if("flag_line_total_mismatch").alias("line_total_mismatches"),
        F.count_if(F.col("total_amount").isNull() | (F.col("total_amount") == 0)).alias("missing_total"),
        F.count_if(~has_text("raw_currency")).alias("missing_currency"),
        F.count_if(F.col("vendor") == "").alias("missing_vendor"),
    )
    return outputs.select(
        "input_rows", "distinct_rows", "output_rows",
        (F.col("distinct_rows") - F.col("output_rows")).alias("duplicates_removed"),
        "flagged_failed", "line_total_mismatches", "missing_total", "missing_currency", "missing_vendor",
    )


def failed_sample(clean: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` failed clean invoices by source_file, numbered from 1."""
    first = clean.filter("flag_failed").select("invoice_number", "source_file", "vendor").orderBy("source_file").limit(n)
    return first.select(F.row_number().over(Window.orderBy("source_file")).alias("rank"),
                        "invoice_number", "source_file", "vendor")


def line_total_mismatches(clean: DataFrame) -> DataFrame:
    """Clean invoices whose line items do not add up to the total (own currency)."""
    s = items_sum(F.col("line_items"))
    return clean.filter("flag_line_total_mismatch").select(
        "source_file", "invoice_number", s.alias("items_sum"), "total_amount",
        (s - F.col("total_amount")).alias("difference"))


def currency_rates_applied(clean_full: DataFrame) -> DataFrame:
    """Per clean currency code: invoices, the rate applied and whether the code is known."""
    return clean_full.groupBy("currency").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.first("rate").alias("rate"),
        F.first("known").alias("known"),
    )
