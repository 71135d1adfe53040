"""Spend statistics over clean invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import iso_date
from ledgerspark.functions.text import collapse_whitespace
from ledgerspark.operators.ranking import exact_median, global_rank, top_n

def spend_order():
    """Spend descending, ties by vendor ascending."""
    return [F.col("spend_usd").desc(), F.col("vendor").asc()]


def dated(clean: DataFrame) -> DataFrame:
    """Clean rows whose invoice_date is a real date written yyyy-mm-dd, with ``date``."""
    return clean.withColumn("date", iso_date("invoice_date")).filter(F.col("date").isNotNull())


def _spend(col: str = "total_amount_usd"):
    return F.coalesce(F.sum(col), F.lit(0.0)).alias("spend_usd")


def vendor_spend(rows: DataFrame) -> DataFrame:
    """Spend and invoice count per vendor (vendor '' left out), unranked."""
    return (rows.filter(F.col("vendor") != "")
            .groupBy("vendor").agg(_spend(), F.count(F.lit(1)).alias("invoices")))


def spend_per_vendor(rows: DataFrame) -> DataFrame:
    """Spend per vendor over dated rows, ranked by spend descending then vendor."""
    ranked = global_rank(vendor_spend(rows), spend_order())
    return ranked.select("rank", "vendor", "spend_usd", "invoices")


def top_vendors(rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` vendors with the largest spend."""
    return top_n(vendor_spend(rows), spend_order(), n).select("rank", "vendor", "spend_usd")


def vendor_chart(rows: DataFrame, n: int = 10) -> DataFrame:
    """Chart-ready top ``n`` vendors with the leader marked."""
    return top_n(vendor_spend(rows), spend_order(), n).select(
        "rank", "vendor", "spend_usd", (F.col("rank") == 1).alias("is_leader"))


def every_month(months: DataFrame) -> DataFrame:
    """``months`` (month: its first day, spend_usd, invoices) with the months between them that have no row, as zero."""
    grid = months.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (grid.join(months, "month", "left")
            .select(F.last_day("month").alias("month_end"),
                    F.coalesce("spend_usd", F.lit(0.0)).alias("spend_usd"),
                    F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices")))


def spend_per_month(rows: DataFrame) -> DataFrame:
    """Spend per calendar month with months without invoices as zero.

    Months are aggregated first (one row per month), so the gap-filling grid
    and its join are as small as the calendar span, whatever the row count.
    """
    return every_month(rows.groupBy(F.trunc("date", "MM").alias("month"))
                       .agg(_spend(), F.count(F.lit(1)).alias("invoices")))


def spend_after_close(rows: DataFrame) -> DataFrame:
    """Per month, USD spend known when the month was closed and spend known now.

    ``rows``: dated clean invoices with ``known_at``. A month is closed when
    the month after it ends.
    """
    month = F.trunc("date", "MM")
    in_time = F.col("known_at") < F.add_months(month, 2).cast("timestamp_ntz")
    months = rows.select(month.alias("month"), "total_amount_usd", in_time.alias("in_time")).groupBy("month").agg(
        F.coalesce(F.sum(F.when(F.col("in_time"), F.col("total_amount_usd"))), F.lit(0.0)).alias("reported_usd"),
        F.coalesce(F.sum("total_amount_usd"), F.lit(0.0)).alias("current_usd"),
        F.count_if(~F.col("in_time")).alias("late_invoices"))
    reported = F.col("reported_usd")
    change = F.when(reported != 0, (F.col("current_usd") - reported) / reported * 100)
    return months.select(F.last_day("month").alias("month_end"), "reported_usd", "current_usd", "late_invoices",
                         change.alias("change_pct"))


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Percent change against the month before; +/-Infinity after a zero month.

    The window has no partition key, but runs over one row per month.
    """
    prev = F.lag("spend_usd").over(Window.orderBy("month_end"))
    cur = F.col("spend_usd")
    pct = (F.when(prev.isNull(), F.lit(None).cast("double"))
           .when(prev == 0, F.when(cur > 0, F.lit(float("inf"))).when(cur < 0, F.lit(float("-inf"))))
           .otherwise((cur - prev) / prev * 100))
    return monthly.select("month_end", "spend_usd", pct.alias("pct_change"))


def peak_month(monthly: DataFrame) -> DataFrame:
    """The month with the greatest spend, the earliest on a tie."""
    return monthly.orderBy(F.col("spend_usd").desc(), F.col("month_end").asc()).limit(1).select("month_end", "spend_usd")


def spend_outliers(rows: DataFrame) -> DataFrame:
    """Rows whose USD amount exceeds mean + 3 sample standard deviations (one-sided)."""
    bound = rows.agg((F.avg("total_amount_usd") + 3 * F.stddev_samp("total_amount_usd")).alias("_bound"))
    # One row, so the broadcast side is bounded; a null bound (fewer than two amounts) keeps nothing.
    return (rows.join(F.broadcast(bound), F.col("total_amount_usd") > F.col("_bound"))
            .select("source_file", "invoice_number", "vendor", "total_amount_usd"))


def spend_summary(clean: DataFrame) -> DataFrame:
    """Totals, count, mean and exact median over dated rows; undated rows counted."""
    flagged = clean.withColumn("date", iso_date("invoice_date"))
    kept = flagged.filter(F.col("date").isNotNull())
    median = exact_median(kept, "total_amount_usd")
    summary = flagged.agg(
        F.coalesce(F.sum(F.when(F.col("date").isNotNull(), F.col("total_amount_usd"))), F.lit(0.0)).alias("total_spend"),
        F.count_if(F.col("date").isNotNull()).alias("invoice_count"),
        F.avg(F.when(F.col("date").isNotNull(), F.col("total_amount_usd"))).alias("average_amount"),
        F.count_if(F.col("date").isNull()).alias("dropped_undated"),
    )
    return summary.select("total_spend", "invoice_count", "average_amount",
                          F.lit(median).cast("double").alias("median_amount"), "dropped_undated")


def spend_median_approx(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median (a value of the data within 1/accuracy of the middle rank) and exact n."""
    return rows.agg(F.percentile_approx("total_amount_usd", 0.5, accuracy).alias("median_amount"),
                    F.count("total_amount_usd").alias("n"))


def vendor_month_spend(rows: DataFrame) -> DataFrame:
    """Spend per vendor and month end, vendor '' left out, no gap filling."""
    return (rows.filter(F.col("vendor") != "")
            .groupBy("vendor", F.last_day("date").alias("month_end"))
            .agg(_spend(), F.count(F.lit(1)).alias("invoices")))


def vendor_quality(clean: DataFrame) -> DataFrame:
    """Per clean vendor: invoices, failed, mismatched and undated counts."""
    return clean.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if("flag_failed").alias("failed"),
        F.count_if("flag_line_total_mismatch").alias("mismatched"),
        F.count_if(iso_date("invoice_date").isNull()).alias("undated"),
    )


def item_spend(rows: DataFrame) -> DataFrame:
    """USD spend per purchased item of dated clean invoices; letter case and white space of descriptions don't matter."""
    each = rows.select("source_file", "rate", F.explode("line_items").alias("entry")).filter(F.col("entry").isNotNull())
    item = F.lower(collapse_whitespace(F.coalesce("entry.description", F.lit(""))))
    # Entries are summed per invoice first, so invoices are counted without a distinct count over all entries.
    per_invoice = each.groupBy(item.alias("item"), "source_file").agg(
        F.sum(F.col("entry.amount") * F.col("rate")).alias("spend"), F.count(F.lit(1)).alias("n"))
    return per_invoice.groupBy("item").agg(F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend_usd"), F.sum("n").alias("lines"),
                                           F.count(F.lit(1)).alias("invoices"))


def double_payments(clean: DataFrame) -> DataFrame:
    """Clean invoices that agree in vendor, number, total and currency once spelling is set aside: would be paid twice.

    Vendors are compared by their letters and digits, numbers by their digits.
    Rows that lack one of the four are left out.
    """
    vendor, digits = F.lower(F.regexp_replace("vendor", r"[^\p{L}\p{N}]+", "")), F.regexp_replace("invoice_number", "[^0-9]+", "")
    same = clean.select("source_file", "invoice_number", "total_amount_usd", vendor.alias("v"), digits.alias("n"), "total_amount", "currency")
    same = same.filter("v != '' AND n != '' AND total_amount != 0 AND currency != ''")
    key = ["v", "n", "total_amount", "currency"]
    groups = same.groupBy(*key).agg(F.min("source_file").alias("first_file"), F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")
    return same.join(groups, key).select("source_file", "first_file", "group_size", "invoice_number", "total_amount_usd")
