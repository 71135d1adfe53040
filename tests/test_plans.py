"""Physical plans keep the properties the jobs are designed for: no Python where none is needed,
broadcast lookups, column pruning at the scan, partial top-k, and partial aggregation before shuffles."""

from ledgerspark.operators import cleaning, statistics
from ledgerspark.plans import jobs
from ledgerspark.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas")


def plan_of(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_cleaning_and_statistics_run_without_python(spark, sf001):
    clean = cleaning.clean_invoices(read_table(spark, sf001, "extractions"), read_table(spark, sf001, "exchange_rates"))
    for df in (clean, statistics.spend_per_month(statistics.dated(clean)), jobs.top_vendors(spark, sf001),
               jobs.vendor_quality(spark, sf001), jobs.duplicate_invoice_groups(spark, sf001)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_rate_lookup_is_broadcast_and_dedup_is_partial(spark, sf001):
    clean = cleaning.clean_invoices(read_table(spark, sf001, "extractions"), read_table(spark, sf001, "exchange_rates"))
    plan = plan_of(clean)
    assert "BroadcastHashJoin" in plan
    assert "partial_min" in plan


def test_top_vendors_reads_only_the_columns_it_needs(spark, sf001):
    plan = plan_of(jobs.top_vendors(spark, sf001))
    scans = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema") and "vendor" in line]
    assert scans and all("line_items" not in s and "source_file" not in s and "extracted_at" not in s for s in scans)


def test_vector_ranking_limits_each_question_before_the_shuffle(spark, sf001):
    plan = plan_of(jobs.vector_topk_filtered(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "FlatMapCoGroupsInArrow" in plan


def test_latest_documents_reduces_before_the_shuffle(spark, sf001):
    from ledgerspark.operators import documents

    plan = plan_of(documents.latest_documents(read_table(spark, sf001, "invoice_docs")))
    assert "partial_max_by" in plan
