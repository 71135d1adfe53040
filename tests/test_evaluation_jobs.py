"""Invariants of the jobs that have no reference SQL."""

from pyspark.sql import functions as F

from ledgerspark.plans import jobs


def test_extraction_paths_and_shares(spark, sf001):
    ex = jobs.extract_invoices(spark, sf001)
    docs = jobs.latest_documents(spark, sf001)
    with_text = docs.filter(F.regexp_like("text", F.lit(r"(?U)\S"))).count()
    assert ex.count() == with_text == ex.select("source_file").distinct().count()
    shares = jobs.extraction_outcomes(spark, sf001).collect()
    assert abs(sum(r.share for r in shares) - 1) < 1e-9
    assert {r.extraction_path for r in shares} <= {"llm", "retry", "fallback"}


def test_prompt_scores_are_shares(spark, sf001):
    rows = jobs.prompt_scores(spark, sf001).collect()
    assert {r.prompt_version for r in rows} == {"v1_plain", "v2_descriptions", "v3_example"}
    for r in rows:
        for f in ["overall_accuracy", "vendor", "invoice_number", "invoice_date", "total_amount", "currency", "line_items"]:
            assert 0.0 <= r[f] <= 1.0
        assert r.overall_accuracy <= min(r.vendor, r.total_amount)


def test_answers_refuse_without_context(spark, sf001):
    answers = {r.question_id: r for r in jobs.answer_questions(spark, sf001).collect()}
    unanswered = {r.question_id for r in jobs.unanswered_questions(spark, sf001).collect()}
    assert answers and unanswered
    for qid in unanswered:
        a = answers[qid]
        assert a.answer == "I don't know" and a.sources == [] and a.context_found is False
    for a in answers.values():
        if a.answer.strip().lower() == "i don't know":
            assert a.context_found is False
    scores = jobs.qa_scores(spark, sf001).collect()
    assert {r.prompt_version for r in scores} == {"v1_strict", "v2_strictest"}


def test_retry_prompts_have_three_messages(spark, sf001):
    rows = jobs.retry_prompts(spark, sf001).collect()
    assert rows and all(len(r.messages) == 3 and r.messages[2].content.startswith("Previous attempt failed with error: ")
                        for r in rows)


def test_reply_validation_keeps_one_row_per_reply(spark, sf001):
    v = jobs.reply_validation(spark, sf001)
    assert v.count() == spark.read.parquet(f"{sf001}/model_replies.parquet").count()
    assert v.filter(~F.col("is_valid") & F.col("vendor").isNotNull()).count() == 0


def test_build_index_upserts_every_unique_chunk(spark, sf001, tmp_path):
    root = str(tmp_path / "idx")
    built = jobs.build_index(spark, sf001, root)
    chunks = jobs.chunk_documents(spark, sf001)
    unique = chunks.groupBy("chunk_id").count().filter("count = 1").count()
    assert built.count() == unique == built.select("chunk_id").distinct().count()
    again = jobs.build_index(spark, sf001, root)
    assert again.count() == unique


def test_approx_median_is_close_to_exact(spark, sf001):
    exact = jobs.spend_report(spark, sf001).first().median_amount
    approx = jobs.spend_median_approx(spark, sf001).first()
    dated = jobs.spend_per_month(spark, sf001)
    assert approx.n > 0 and dated.count() > 0
    assert abs(approx.median_amount - exact) / exact < 0.05


def test_failure_table_is_agreement_with_trust_decision(spark, sf001):
    table = jobs.failure_table(spark, sf001)
    assert table.columns[-2:] == ["chosen", "manual_review"]
    agreement = {r.source_file: tuple(r) for r in jobs.extraction_agreement(spark, sf001).collect()}
    trust = {r.source_file: (r.chosen, r.manual_review) for r in jobs.trust_or_fallback(spark, sf001).collect()}
    details = ["llm_invoice_date", "regex_invoice_date", "llm_line_items"]
    got = {r.source_file: tuple(r) for r in table.drop(*details).collect()}
    assert got == {k: agreement[k] + trust[k] for k in agreement}
    records = {r.source_file: (r.invoice_date or "", r.line_items or []) for r in jobs.extract_invoices(spark, sf001).collect()}
    patterns = {r.source_file: r.invoice_date for r in jobs.regex_extract(spark, sf001).collect()}
    for r in table.select("source_file", *details).collect():
        assert (r.llm_invoice_date, r.llm_line_items) == records.get(r.source_file, ("", []))
        assert r.regex_invoice_date == patterns.get(r.source_file, "")
