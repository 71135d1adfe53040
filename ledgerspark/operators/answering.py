"""Question answering over the chunk index with recorded replies and guards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import prompts
from ledgerspark.functions.grounding import (KNOWN_VENDOR_NAMES, REFUSAL, asks_person, faithful, is_refusal,
                                             names_in, question_invoice_number)
from ledgerspark.functions.replies import answer_reply
from ledgerspark.functions.vectors import searchable
from ledgerspark.operators.inference import batch_infer, embed_column
from ledgerspark.operators.knn import exact_topk
from ledgerspark.sources.store import materialize


def question_filter(questions: DataFrame) -> DataFrame:
    return questions.select("question_id", question_invoice_number(F.col("question")).alias("invoice_number"))


def topk(questions: DataFrame, index: DataFrame, k: int = 4, filtered: bool = True) -> DataFrame:
    """Top-k chunks per question; restricted to the named invoice when ``filtered``."""
    q = questions.select("question_id", "embedding", question_invoice_number(F.col("question")).alias("filter"))
    return exact_topk(q, index, k=k, filter_col="filter" if filtered else None)


def with_texts(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Hits with the chunk_text of their chunks; an index holds each chunk_id once."""
    return hits.join(index.select("chunk_id", "chunk_text"), "chunk_id").select(*hits.columns, "chunk_text")


def unanswered_questions(questions: DataFrame, index: DataFrame) -> DataFrame:
    """Questions retrieval cannot serve: 'no_vector', 'no_match' (filter matches no chunk) or 'empty_index'.

    No search is run: a question is served when the index holds a searchable
    vector of its length, under the invoice number it names if it names one.
    """
    size = F.size("embedding").alias("length")
    named = index.filter(searchable(F.col("embedding"))).select(F.col("invoice_number").alias("number"), size).distinct()
    served = named.unionByName(named.select(F.lit(None).cast("string").alias("number"), "length")).distinct()
    q = questions.select("question_id", "embedding", question_invoice_number(F.col("question")).alias("invoice_number"),
                         F.when(searchable(F.col("embedding")), F.size("embedding")).alias("q_length"))
    missing = q.join(served, F.col("invoice_number").eqNullSafe(F.col("number")) & (F.col("q_length") == F.col("length")), "left_anti")
    reason = (F.when(F.col("embedding").isNull(), "no_vector")
              .when(F.col("invoice_number").isNotNull(), "no_match")
              .otherwise("empty_index"))
    return missing.select("question_id", "invoice_number", reason.alias("reason"))


def qa_context(hits: DataFrame) -> DataFrame:
    """Per question with hits: context, prompt snippets, hit count and sources in rank order."""
    per_q = hits.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "chunk_id", "invoice_number", "chunk_text"))).alias("h"))
    return per_q.select(
        "question_id", F.size("h").alias("hits"),
        F.array_join(F.transform("h", lambda x: x["chunk_text"]), " ").alias("context"),
        F.array_join(F.transform("h", lambda x: F.concat(F.lit("[Invoice "), x["invoice_number"], F.lit("] "),
                                                         x["chunk_text"])), "\n\n").alias("snippets"),
        F.transform("h", lambda x: x["chunk_id"]).alias("sources"))


def qa_prompts(questions: DataFrame, context: DataFrame, versions=prompts.QA_VERSIONS) -> DataFrame:
    j = context.join(questions.select("question_id", "question"), "question_id")
    v = j.select("question_id", "question", "snippets", F.explode(F.array(*[F.lit(x) for x in versions])).alias("prompt_version"))
    return v.select("question_id", "prompt_version",
                    prompts.qa_user_content(F.col("question"), F.col("snippets")).alias("user_content"),
                    prompts.qa_messages(F.col("prompt_version"), F.col("question"), F.col("snippets")).alias("messages"))


def latest_answer_replies(replies: DataFrame) -> DataFrame:
    return (replies.groupBy("question_id", "prompt_version")
            .agg(F.max_by(F.struct("reply_id", "reply", "error"), F.struct("replied_at", "reply_id")).alias("r"))
            .select("question_id", "prompt_version", "r.*"))


def answer_parse(questions: DataFrame, replies: DataFrame, versions=prompts.QA_VERSIONS) -> DataFrame:
    """Answer and sources of each question's latest reply per version; a missing reply is a refusal."""
    qv = questions.select("question_id", F.explode(F.array(*[F.lit(x) for x in versions])).alias("prompt_version"))
    j = qv.join(latest_answer_replies(replies).filter(F.col("prompt_version").isin(versions)),
                ["question_id", "prompt_version"], "left")
    p = j.withColumn("p", answer_reply("reply", "error"))
    return p.select("question_id", "prompt_version", "p.answer", "p.sources", "p.parsed")


def person_guard(questions: DataFrame, parsed: DataFrame, vendors: list[str] = KNOWN_VENDOR_NAMES) -> DataFrame:
    j = parsed.join(questions.select("question_id", "question"), "question_id")
    ap = asks_person(F.col("question"))
    return j.select("question_id", "prompt_version", "answer", "sources", "parsed", ap.alias("asks_person"),
                    (ap & (F.size(names_in(F.col("answer"), vendors)) == 0)).alias("refuse"))


def answer_faithfulness(guarded: DataFrame, context: DataFrame) -> DataFrame:
    j = guarded.join(context.select("question_id", "context"), "question_id")
    answer = F.when(F.col("refuse"), F.lit(REFUSAL)).otherwise(F.col("answer"))
    return j.select("question_id", "prompt_version", faithful(answer, F.col("context")).alias("faithful"))


def final_answers(guarded: DataFrame, context: DataFrame) -> DataFrame:
    """The final answer per question and version after retrieval, person guard and grounding."""
    j = guarded.join(context.select("question_id", "context"), "question_id", "left")
    has_hits = F.col("context").isNotNull()
    refuse = F.coalesce(F.col("refuse"), F.lit(False))
    guarded_answer = F.when(refuse, F.lit(REFUSAL)).otherwise(F.col("answer"))
    guarded_sources = F.when(refuse, F.array().cast("array<string>")).otherwise(F.col("sources"))
    ok = faithful(guarded_answer, F.col("context"))
    answer = F.when(~has_hits | ~ok, F.lit(REFUSAL)).otherwise(guarded_answer)
    sources = F.when(~has_hits | ~ok, F.array().cast("array<string>")).otherwise(guarded_sources)
    staged = j.select("question_id", "prompt_version", answer.alias("answer"), sources.alias("sources"),
                      (has_hits & ok).alias("found"))
    return staged.select("question_id", "prompt_version", "answer", "sources",
                         (F.col("found") & ~is_refusal(F.col("answer"))).alias("context_found"))


def qa_hits(questions: DataFrame, answers: DataFrame) -> DataFrame:
    j = answers.join(questions.select("question_id", "answerable", "expected_phrase"), "question_id")
    yes = F.col("answerable") == "yes"
    hit = F.when(yes, F.instr(F.lower("answer"), F.lower(F.coalesce("expected_phrase", F.lit("")))) > 0).otherwise(
        F.instr(F.lower("answer"), F.lit("i don't know")) > 0)
    return j.select("question_id", "prompt_version", "answerable", "answer", F.coalesce(hit, F.lit(False)).alias("hit"))


def qa_scores(hits: DataFrame) -> DataFrame:
    yes = F.col("answerable") == "yes"
    answered = F.count_if(yes & F.col("hit"))
    n_yes = F.count_if(yes)
    refused = F.count_if(~yes & F.col("hit"))
    n_no = F.count_if(F.col("answerable") == "no")
    return hits.groupBy("prompt_version").agg(
        F.when(n_yes == 0, F.lit(0.0)).otherwise(answered / n_yes).alias("answer_accuracy"),
        F.when(n_no == 0, F.lit(0.0)).otherwise(refused / n_no).alias("refusal_rate"))


def embed_questions(questions: DataFrame, embed_factory: Callable) -> DataFrame:
    """Questions with ``embedding`` made from their text, which must be by the embedder that built the index."""
    return embed_column(questions.drop("embedding"), "question", embed_factory)


def production_prompt(question: Column, snippets: Column) -> Column:
    """The chat messages of the QA prompt in production."""
    return prompts.qa_messages(F.lit(prompts.PRODUCTION_QA_VERSION), question, snippets)


def answer_with_model(questions: DataFrame, index: DataFrame, model_factory: Callable, work_path: str,
                      prompt: Callable[[Column, Column], Column] = production_prompt, k: int = 4) -> DataFrame:
    """Answer questions with a live model: retrieve, prompt, generate, then guard and ground.

    ``prompt`` builds the messages (role, content) from the question and its
    snippets. Retrieval is the invoice-filtered top-``k``. Only questions with
    retrieved chunks reach the model, in Arrow batches; hits and model output
    are written under ``work_path`` before use, so no call is repeated by a
    recomputation. A failed call, an unparsable reply, a person question
    answered without a name, or an ungrounded answer becomes a refusal row.
    """
    hits = materialize(with_texts(topk(questions, index, k=k), index), f"{work_path}/hits")
    context = qa_context(hits)
    asked = context.join(questions.select("question_id", "question"), "question_id").select(
        "question_id", prompt(F.col("question"), F.col("snippets")).alias("messages"))
    generated = batch_infer(asked, "messages", model_factory).select(
        "question_id", F.col("generation.output").alias("reply"), F.col("generation.error").alias("error"))
    generated = materialize(generated, f"{work_path}/replies")
    parsed = (questions.select("question_id", F.lit("live").alias("prompt_version")).join(generated, "question_id", "left")
              .withColumn("p", answer_reply("reply", "error"))
              .select("question_id", "prompt_version", "p.answer", "p.sources", "p.parsed"))
    return final_answers(person_guard(questions, parsed), context).drop("prompt_version")


def retrieval_scores(questions: DataFrame, labels: DataFrame, hits: DataFrame) -> DataFrame:
    """How often the hits of answerable questions hold the invoice they name and a chunk labelled as answering.

    One row: questions naming an invoice and the share with a hit of it
    (letter case, hyphens and white space aside); labelled questions, the
    share with a labelled hit, and the mean of 1 / rank of the first one.
    """
    def plain(number):
        return F.lower(F.regexp_replace(number, r"(?U)[\s\-]", ""))

    asked = questions.filter(F.col("answerable") == "yes").select(
        "question_id", question_invoice_number(F.col("question")).alias("named"))
    labelled = labels.select("question_id", "chunk_id").distinct().withColumn("answers", F.lit(True))
    found = (hits.join(asked, "question_id").join(labelled, ["question_id", "chunk_id"], "left").groupBy("question_id")
             .agg(F.max((plain(F.col("invoice_number")) == plain(F.col("named"))).cast("int")).alias("invoice_hit"),
                  F.min(F.when(F.col("answers"), F.col("rank"))).alias("first_rank")))
    per_question = (asked.join(found, "question_id", "left")
                    .join(labels.select("question_id", F.lit(True).alias("labelled")).distinct(), "question_id", "left"))
    named, has_label = F.col("named").isNotNull(), F.coalesce("labelled", F.lit(False))

    def mean(condition, value):
        return F.coalesce(F.avg(F.when(condition, F.coalesce(value, F.lit(0.0)))), F.lit(0.0))

    return per_question.agg(
        F.count_if(named).alias("questions"),
        mean(named, F.col("invoice_hit").cast("double")).alias("invoice_hit_rate"),
        F.count_if(has_label).alias("labelled"),
        mean(has_label, F.col("first_rank").isNotNull().cast("double")).alias("answer_hit_rate"),
        mean(has_label, 1 / F.col("first_rank")).alias("mean_reciprocal_rank"))
