"""Invoice field extraction: regex fallback, recorded model replies, path choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import prompts
from ledgerspark.functions.dates import DATE_FORMATS, DOTTED_FORMAT, parse_date
from ledgerspark.functions.replies import invoice_reply
from ledgerspark.functions.text import has_text, strip
from ledgerspark.schemas import LINE_ITEMS_DDL

# Fixed fallback patterns (Java syntax; (?U) makes \s \d \w Unicode classes,
# (?d) makes only \n a line end). Vendor: first non-empty line. Number, date,
# total and currency patterns as the fallback extractor has always used them;
# the total pattern is greedy, so 'GBP 13,082.48' yields 82.48.
VENDOR_PATTERN = r"(?Umd)^(.+)$"
NUMBER_PATTERN = r"(?U)(?:Billing\s*ID|Invoice\s*(?:#|No|Number))\s*[:\-\s]+\s*([A-Za-z0-9\-]+)"
DATE_PATTERN = r"(?U)Date\s*(?:of issue|issued)?\s*[:\-\s]+\s*([\d]{1,2}[\s\w]*[\d]{4})"
TOTAL_PATTERN = r"(?U)(?:Grand\s*Total|Total\s*Due|Please\s*remit|Amount\s*Due)[\s:\w]*([\d,]+\.?\d{0,2})"
CURRENCY_PATTERN = r"(?U)(?:Grand\s*Total|Total\s*Due|Please\s*remit)[\s:\w]*([A-Z]{3})"
CURRENCY_END_PATTERN = r"(?Ud)([A-Z]{3})\s*[\d,]+\.?\d{0,2}\s*$"

FIELD_COLUMNS = ["vendor", "invoice_number", "invoice_date", "total_amount", "currency", "line_items"]
EXTRACTION_COLUMNS = ["source_file", *FIELD_COLUMNS, "extraction_path"]


def regex_fields(text) -> F.Column:
    """STRUCT(vendor, invoice_number, invoice_date, total_amount, currency) by the fallback patterns."""
    t = F.col(text) if isinstance(text, str) else text

    def grab(pattern):
        return strip(F.regexp_extract(t, pattern, 1))

    total = F.coalesce(F.regexp_replace(F.regexp_extract(t, TOTAL_PATTERN, 1), ",", "").try_cast("double"), F.lit(0.0))
    cur1 = F.regexp_extract(t, CURRENCY_PATTERN, 1)
    cur2 = F.regexp_extract(t, CURRENCY_END_PATTERN, 1)
    return F.struct(
        grab(VENDOR_PATTERN).alias("vendor"),
        grab(NUMBER_PATTERN).alias("invoice_number"),
        grab(DATE_PATTERN).alias("invoice_date"),
        total.alias("total_amount"),
        strip(F.when(cur1 != "", cur1).otherwise(cur2)).alias("currency"),
    )


def regex_extract(docs: DataFrame) -> DataFrame:
    """Fallback extraction of every current document with text."""
    return (docs.filter(has_text("text"))
            .select(F.col("file_name").alias("source_file"), regex_fields("text").alias("r"))
            .select("source_file", "r.*"))


# Patterns for invoices of any layout. An amount is a currency code or $ and digits with any grouping.
AMOUNT = r"([A-Z]{3}|\$)\s*([0-9]+(?:[.,][0-9]+)*)"
TOTAL_LABELS = r"(?i:Grand\s+Total|Total\s+Due|Please\s+remit|Amount\s+Due|Balance\s+Due|Total)"
ANY_TOTAL = rf"(?U)\b{TOTAL_LABELS}\b[\s:]*{AMOUNT}"
ANY_NUMBER = r"\bINV-([0-9]+)|\b([0-9]+)-INV\b|\b[0-9]{4}/INV/([0-9]+)|#([0-9]+)/INV\b"
ANY_DATE = (r"(?U)\b(?i:Date\s+of\s+issue|Issued)\b[\s:]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}[/.][0-9]{1,2}[/.][0-9]{4}"
            r"|[0-9]{1,2}\s+\p{L}+\s+[0-9]{4}|\p{L}+\s+[0-9]{1,2},\s*[0-9]{4})\b")
ITEM_LINE = rf"(?Umd)^\s*-\s*[0-9]+\s*x\s+(.*?)\s+at\s+(?:[A-Z]{{3}}|\$)\s*[0-9.,]+\s*=\s*{AMOUNT}"
MONTH_FIRST = [("MMM d, yyyy", r"^\p{L}+ \d{1,2}, ?\d{4}$"), ("MMMM d, yyyy", r"^\p{L}+ \d{1,2}, ?\d{4}$")]


def any_amount(digits) -> F.Column:
    """The number that grouped digits mean: a comma or point before exactly two final digits is the decimal mark."""
    plain = F.regexp_replace(F.regexp_replace(digits, r"[.,]([0-9]{2})$", "_$1"), "[.,]", "")
    return F.replace(plain, F.lit("_"), F.lit(".")).try_cast("double")


def extract_any_layout(docs: DataFrame) -> DataFrame:
    """Invoice records, line items included, from texts of any number, date and amount style; no model is asked.

    The first labelled total counts. What is missing or unreadable is '' (a
    total 0.0, items an empty list).
    """
    number = F.coalesce(*[F.nullif(F.regexp_extract("text", ANY_NUMBER, i), F.lit("")) for i in range(1, 5)])
    currency = F.regexp_extract("text", ANY_TOTAL, 1)
    date = parse_date(F.regexp_extract("text", ANY_DATE, 1), [*DATE_FORMATS, DOTTED_FORMAT, *MONTH_FIRST])
    items = F.transform(F.regexp_extract_all("text", F.lit(ITEM_LINE), F.lit(0)), lambda line: F.struct(
        F.regexp_extract(line, ITEM_LINE, 1).alias("description"), any_amount(F.regexp_extract(line, ITEM_LINE, 3)).alias("amount")))
    return docs.filter(has_text("text")).select(
        F.col("file_name").alias("source_file"), strip(F.regexp_extract("text", VENDOR_PATTERN, 1)).alias("vendor"),
        F.coalesce(F.concat(F.lit("INV-"), number), F.lit("")).alias("invoice_number"),
        F.coalesce(F.date_format(date, "yyyy-MM-dd"), F.lit("")).alias("invoice_date"),
        F.coalesce(any_amount(F.regexp_extract("text", ANY_TOTAL, 2)), F.lit(0.0)).alias("total_amount"),
        F.when(currency == "$", "USD").otherwise(currency).alias("currency"), items.cast(LINE_ITEMS_DDL).alias("line_items"))


def latest_replies(replies: DataFrame) -> DataFrame:
    """One reply per (file_name, prompt_version, attempt): greatest replied_at, then reply_id."""
    keep = F.struct("reply_id", "reply", "error", "replied_at", "input_tokens", "output_tokens", "latency_ms")
    return (replies.groupBy("file_name", "prompt_version", "attempt")
            .agg(F.max_by(keep, F.struct("replied_at", "reply_id")).alias("r"), F.count(F.lit(1)).alias("copies"))
            .select("file_name", "prompt_version", "attempt", "r.*", "copies"))


def validate_replies(replies: DataFrame) -> DataFrame:
    """Each reply with ``check``: STRUCT(is_valid, invalid_reason, typed fields)."""
    return replies.withColumn("check", invoice_reply("reply", "error"))


def reply_validation(replies: DataFrame) -> DataFrame:
    """Flat validation result per reply_id (invalid rows carry null fields and a reason)."""
    return validate_replies(replies).select(
        "reply_id", "check.is_valid", "check.vendor", "check.invoice_number", "check.invoice_date",
        "check.total_amount", "check.currency", "check.line_items", "check.invalid_reason")


def replies_per_file(validated: DataFrame) -> DataFrame:
    """One row per file with its (prompt_version, attempt, check) replies, at most a few per file."""
    return validated.groupBy("file_name").agg(
        F.collect_list(F.struct("prompt_version", "attempt", "check")).alias("replies"))


def _pick(replies, version, attempt):
    hit = F.filter(replies, lambda r: (r["prompt_version"] == version) & (r["attempt"] == attempt))
    return F.try_element_at(hit, F.lit(1))["check"]


def extraction_frame(docs: DataFrame, validated: DataFrame, versions: list[str]) -> DataFrame:
    """Current documents with text, per prompt version, with both attempts and the chosen path.

    Replies are gathered per file first, so the documents (already keyed by
    file_name) meet them in one join. The second attempt is consulted only
    when the first is invalid, and the regex runs only for the fallback rows.
    """
    per_file = replies_per_file(validated.filter(F.col("prompt_version").isin(versions)))
    joined = docs.filter(has_text("text")).select("file_name", "text").join(per_file, "file_name", "left")
    exploded = joined.select("file_name", "text", F.explode(F.array(*[F.lit(v) for v in versions])).alias("prompt_version"), "replies")
    a1 = _pick(F.col("replies"), F.col("prompt_version"), 1)
    a2 = _pick(F.col("replies"), F.col("prompt_version"), 2)
    framed = exploded.select("file_name", "text", "prompt_version", a1.alias("a1"), a2.alias("a2"))
    ok1 = F.coalesce(F.col("a1.is_valid"), F.lit(False))
    ok2 = F.coalesce(F.col("a2.is_valid"), F.lit(False))
    path = F.when(ok1, F.lit("llm")).when(ok2, F.lit("retry")).otherwise(F.lit("fallback"))
    framed = framed.withColumn("extraction_path", path)
    rx = regex_fields("text")
    fields = {}
    for name in ["vendor", "invoice_number", "invoice_date", "total_amount", "currency"]:
        fields[name] = (F.when(F.col("extraction_path") == "llm", F.col(f"a1.{name}"))
                        .when(F.col("extraction_path") == "retry", F.col(f"a2.{name}"))
                        .otherwise(rx[name]))
    fields["line_items"] = (F.when(F.col("extraction_path") == "llm", F.col("a1.line_items"))
                            .when(F.col("extraction_path") == "retry", F.col("a2.line_items"))
                            .otherwise(F.array().cast(LINE_ITEMS_DDL)))
    return framed.select("*", *[v.alias(k) for k, v in fields.items()])


def extract_invoices(docs: DataFrame, validated: DataFrame, version: str = prompts.PRODUCTION_EXTRACTION_VERSION) -> DataFrame:
    """One invoice record per current document with text, and the path taken."""
    frame = extraction_frame(docs, validated, [version])
    return frame.select(F.col("file_name").alias("source_file"), *FIELD_COLUMNS, "extraction_path")


def extraction_prompts(docs: DataFrame, versions: list[str] = prompts.EXTRACTION_VERSIONS) -> DataFrame:
    """Messages of each extraction prompt version for every current document with text."""
    with_text = docs.filter(has_text("text")).select("file_name", "text")
    v = with_text.select("file_name", "text", F.explode(F.array(*[F.lit(x) for x in versions])).alias("prompt_version"))
    return v.select("file_name", "prompt_version",
                    prompts.extraction_user_content(F.col("text")).alias("user_content"),
                    prompts.extraction_messages(F.col("prompt_version"), F.col("text")).alias("messages"))


def retry_prompts(docs: DataFrame, validated: DataFrame) -> DataFrame:
    """Retry messages for documents whose first production reply is missing or invalid."""
    frame = extraction_frame(docs, validated, [prompts.PRODUCTION_EXTRACTION_VERSION])
    failed = frame.filter(~F.coalesce(F.col("a1.is_valid"), F.lit(False)))
    error_text = F.coalesce(F.col("a1.invalid_reason"), F.lit("no reply was recorded for the first attempt"))
    base = prompts.extraction_messages(F.col("prompt_version"), F.col("text"))
    return failed.select(
        "file_name", error_text.alias("error_text"),
        F.concat(base, F.array(prompts.retry_message(error_text))).alias("messages"))


def extraction_outcomes(extractions: DataFrame) -> DataFrame:
    """Documents and share per extraction path."""
    per_path = extractions.groupBy("extraction_path").agg(F.count(F.lit(1)).alias("documents"))
    return per_path.select("extraction_path", "documents",
                           (F.col("documents") / F.sum("documents").over(Window.partitionBy())).alias("share"))


def inference_usage(latest: DataFrame) -> DataFrame:
    """Calls, failures, tokens and latency per prompt version, replies logged twice counted once."""
    failed = F.col("error").isNotNull() | F.col("reply").isNull()
    return latest.groupBy("prompt_version").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(failed).alias("failures"),
        F.sum("input_tokens").cast("bigint").alias("input_tokens"),
        F.sum("output_tokens").cast("bigint").alias("output_tokens"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
