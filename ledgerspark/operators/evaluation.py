"""Scoring extraction against hand labels, and model-versus-regex agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import DATE_FORMATS, DOTTED_FORMAT, normalise_date
from ledgerspark.functions.replies import label_items
from ledgerspark.functions.text import has_text, lower_strip, strip
from ledgerspark.operators.extraction import regex_fields
from ledgerspark.schemas import LINE_ITEMS_DDL

FIELDS = ["vendor", "invoice_number", "invoice_date", "total_amount", "currency", "line_items"]


def truth_items(labels: DataFrame) -> DataFrame:
    """One label per labelled file with its line items parsed."""
    one = labels.dropDuplicates(["source_file"])
    parsed = one.withColumn("p", label_items("line_items"))
    return parsed.select("source_file", "invoice_number", F.col("p.items").alias("items"),
                         F.col("p.parsed").alias("parsed"), F.size("p.items").alias("n_items"))


def _desc(c):
    return F.lower(strip(F.coalesce(c, F.lit(""))))


def matched_items(truth, extracted) -> F.Column:
    """Labelled items reproduced by some extracted item (description containment either way, amount within 0.01)."""
    ext = F.coalesce(extracted, F.array())

    def reproduced(t):
        return F.exists(ext, lambda e: (
            (F.instr(_desc(e["description"]), _desc(t["description"])) > 0)
            | (F.instr(_desc(t["description"]), _desc(e["description"])) > 0))
            & (F.abs(F.coalesce(e["amount"], F.lit(0.0)) - F.coalesce(t["amount"], F.lit(0.0))) < 0.01))

    return F.size(F.filter(F.coalesce(truth, F.array()), reproduced))


def labelled_extractions(truth: DataFrame, frame: DataFrame) -> DataFrame:
    """Labelled files with text, per prompt version, label and extraction side by side."""
    t = truth.select(F.col("source_file").alias("file_name"), F.struct(
        "invoice_number", "items", "parsed", "n_items").alias("truth"))
    return frame.join(t, "file_name")


def line_item_matches(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.col("file_name").alias("source_file"), "prompt_version",
        F.col("truth.n_items").alias("n_truth"),
        F.coalesce(F.size("line_items"), F.lit(0)).alias("n_extracted"),
        matched_items(F.col("truth.items"), F.col("line_items")).alias("matched"))


def truth_comparison(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Field-by-field comparison of each labelled extraction with its label."""
    lab = labels.dropDuplicates(["source_file"]).select(
        F.col("source_file").alias("file_name"),
        *[F.col(c).alias(f"t_{c}") for c in ["vendor", "invoice_number", "invoice_date", "total_amount", "currency"]])
    j = pairs.join(lab, "file_name")
    five = DATE_FORMATS + [DOTTED_FORMAT]
    n_truth = F.col("truth.n_items")
    matched = matched_items(F.col("truth.items"), F.col("line_items"))
    n_ext = F.coalesce(F.size("line_items"), F.lit(0))
    checks = {
        "vendor": lower_strip("vendor") == lower_strip("t_vendor"),
        "invoice_number": lower_strip("invoice_number") == lower_strip("t_invoice_number"),
        "invoice_date": normalise_date("invoice_date", five) == normalise_date("t_invoice_date", five),
        "total_amount": F.coalesce(F.abs(F.col("total_amount") - F.col("t_total_amount")) < 0.01, F.lit(False)),
        "currency": lower_strip("currency") == lower_strip("t_currency"),
        "line_items": F.when(n_truth == 0, n_ext == 0).otherwise(matched >= n_truth / 2),
    }
    out = j.select(F.col("file_name").alias("source_file"), "prompt_version", "extraction_path",
                   *[v.alias(k) for k, v in checks.items()])
    all_ok = F.col(FIELDS[0])
    for f in FIELDS[1:]:
        all_ok = all_ok & F.col(f)
    return out.withColumn("all_correct", all_ok)


def prompt_scores(comparison: DataFrame) -> DataFrame:
    """Share of correct documents per field and overall, per prompt version."""
    def share(c):
        return F.avg(F.col(c).cast("double"))
    return comparison.groupBy("prompt_version").agg(
        share("all_correct").alias("overall_accuracy"), *[share(f).alias(f) for f in FIELDS],
        F.count(F.lit(1)).alias("documents"))


AGREEMENT_COLUMNS = [
    "source_file", "llm_vendor", "llm_invoice_number", "llm_total_amount", "llm_currency",
    "regex_vendor", "regex_invoice_number", "regex_total_amount", "regex_currency",
    "vendor_agree", "total_agree", "currency_agree", "inv_num_agree", "all_agree", "confidence",
]


def extraction_agreement(docs: DataFrame, extractions: DataFrame) -> DataFrame:
    """Model versus regex extraction per current document, with a confidence grade.

    Beside AGREEMENT_COLUMNS: ``ok`` (the document has text), both invoice
    dates and the model's line items.
    """
    ex = extractions.select(F.col("source_file").alias("file_name"),
                            F.struct("vendor", "invoice_number", "invoice_date", "total_amount", "currency", "line_items").alias("m"))
    j = docs.select("file_name", "text").join(ex, "file_name", "left")
    rx = F.when(has_text("text"), regex_fields("text"))
    j = j.select("file_name", has_text("text").alias("ok"), "m", rx.alias("r"))

    def s(c):
        return F.coalesce(c, F.lit(""))

    cols = {
        "llm_vendor": s(F.col("m.vendor")), "llm_invoice_number": s(F.col("m.invoice_number")),
        "llm_total_amount": F.coalesce(F.col("m.total_amount"), F.lit(0.0)), "llm_currency": s(F.col("m.currency")),
        "regex_vendor": s(F.col("r.vendor")), "regex_invoice_number": s(F.col("r.invoice_number")),
        "regex_total_amount": F.coalesce(F.col("r.total_amount"), F.lit(0.0)), "regex_currency": s(F.col("r.currency")),
    }
    details = {"llm_invoice_date": s(F.col("m.invoice_date")), "regex_invoice_date": s(F.col("r.invoice_date")),
               "llm_line_items": F.coalesce("m.line_items", F.array().cast(LINE_ITEMS_DDL))}
    flat = j.select(F.col("file_name").alias("source_file"), "ok", *[v.alias(k) for k, v in (cols | details).items()])
    ok = F.col("ok")
    agree = {
        "vendor_agree": ok & (F.lower(strip("llm_vendor")) == F.lower(strip("regex_vendor"))),
        "total_agree": ok & (F.abs(F.col("llm_total_amount") - F.col("regex_total_amount")) < 0.01),
        "currency_agree": ok & (strip(F.upper("llm_currency")) == strip(F.upper("regex_currency"))),
        "inv_num_agree": ok & (strip("llm_invoice_number") == strip("regex_invoice_number")),
    }
    graded = flat.select("*", *[v.alias(k) for k, v in agree.items()])
    all_agree = F.col("vendor_agree") & F.col("total_agree") & F.col("currency_agree") & F.col("inv_num_agree")
    return graded.select("*", all_agree.alias("all_agree")).select(
        *AGREEMENT_COLUMNS[:-1], F.when(F.col("all_agree"), "high").otherwise("low").alias("confidence"), "ok", *details)


def _trust_columns() -> list[F.Column]:
    """chosen ('regex' when there is no text or vendor or total disagree) and manual_review."""
    chosen = F.when(~F.col("ok") | ~F.col("vendor_agree") | ~F.col("total_agree"), "regex").otherwise("llm")
    missing = ((F.col("regex_vendor") == "").cast("int") + (F.col("regex_invoice_number") == "").cast("int")
               + (F.col("regex_total_amount") == 0.0).cast("int") + (F.col("regex_currency") == "").cast("int"))
    return [chosen.alias("chosen"), (missing >= 3).alias("manual_review")]


def trust_or_fallback(agreement: DataFrame) -> DataFrame:
    """Which extraction to trust per document, and whether it needs manual review."""
    return agreement.select("source_file", *_trust_columns())


def failure_table(agreement: DataFrame) -> DataFrame:
    """The failure analysis table: both extractions, agreements, confidence, dates, line items and the trust decision."""
    return agreement.select(*AGREEMENT_COLUMNS, "llm_invoice_date", "regex_invoice_date", "llm_line_items", *_trust_columns())
