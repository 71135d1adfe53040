"""Search by words against a version that scores every pair of question and chunk."""

import math
import re

from pyspark.sql import functions as F

from ledgerspark.operators.word_search import hybrid_topk, word_topk

TEXTS = ["Invoice INV-77 from Acme Ltd", "invoice inv-78 from ACME ltd, ltd, ltd", "Größe 42: Straße 7", "", "...", None,
         "invoice invoice invoice", "Total due 1,250.00 EUR", "total due 1,250.00 EUR and a long tail of other words", "Invoice INV-77 from Acme Ltd"]
QUESTIONS = ["What is the total of invoice INV-77?", "STRASSE 7 größe", "ltd ltd", "nothing matches", "", None, "1,250.00"]


def tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def by_words(k):
    chunks = [(f"c{i}", tokens(t)) for i, t in enumerate(TEXTS)]
    mean = sum(len(w) for _, w in chunks) / len(chunks)
    out = []
    for number, question in enumerate(QUESTIONS):
        scores = []
        for chunk, held in chunks:
            score = 0.0
            for word in set(tokens(question)):
                n, f = sum(word in w for _, w in chunks), held.count(word)
                score += math.log(1 + (len(chunks) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(held) / mean)
            if round(score, 6) > 0:
                scores.append((-round(score, 6), chunk))
        out += [(number, rank, chunk, -score) for rank, (score, chunk) in enumerate(sorted(scores)[:k], 1)]
    return out


def tables(spark):
    index = spark.createDataFrame([(f"c{i}", "I", t, [1.0, float(i)]) for i, t in enumerate(TEXTS)],
                                  "chunk_id string, invoice_number string, chunk_text string, embedding array<float>")
    questions = spark.createDataFrame([(i, q, None if i < 3 else [1.0, 0.0]) for i, q in enumerate(QUESTIONS)],
                                      "question_id long, question string, embedding array<float>")
    return questions, index


def test_word_search_equals_scoring_every_pair_in_one_block_and_in_many(spark):
    questions, index = tables(spark)
    for rows in (20_000, 2):
        got = word_topk(questions, index, k=3, max_group_rows=rows).orderBy("question_id", "rank").collect()
        assert [(r.question_id, r.rank, r.chunk_id, r.score) for r in got] == by_words(3)


def test_hybrid_search_uses_what_a_question_has(spark):
    questions, index = tables(spark)
    got = {}
    for r in hybrid_topk(questions, index, k=2).orderBy("question_id", "rank").collect():
        got.setdefault(r.question_id, []).append((r.chunk_id, r.score))
    assert [c for c, _ in got[0]] == [c for q, _, c, _ in by_words(2) if q == 0]  # no vector: words alone
    assert got[3] == got[4] == got[5] == [("c0", 1 / 61), ("c1", 1 / 62)]  # no common word: meaning alone
    assert got[6][0][0] == "c7" and got[6][0][1] > 1 / 61  # found by both


def test_search_of_an_empty_index_finds_nothing(spark):
    questions, index = tables(spark)
    assert hybrid_topk(questions, index.filter(F.lit(False))).count() == 0
    assert word_topk(questions.filter(F.lit(False)), index).count() == 0
