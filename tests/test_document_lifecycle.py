"""Where documents end up, spend that became known late, the CSV export, and retrieval scores; all rows are made up."""

import datetime as dt
import json

from ledgerspark.operators import answering, cleaning, statistics
from ledgerspark.schemas import EXCHANGE_RATES, EXTRACTIONS


def record(name, vendor="Acme", number="INV-1", date="2025-01-15", total=10.0, currency="USD", items=((("paper"), 10.0),),
           at=dt.datetime(2025, 2, 1)):
    return (name, vendor, number, date, total, currency, None if items is None else list(items), "llm", at)


def rates(spark):
    return spark.createDataFrame([("USD", 1.0, 0), ("EUR", 2.0, 1)], EXCHANGE_RATES)


def test_every_document_has_one_status(spark):
    rows = [record("a"), record("b"), record("c", vendor=None, number="", total=None), record("d", vendor="", number="", total=None),
            record("e", number="INV-2", total=11.0), record("f", vendor=None, number="", total=None)]
    docs = spark.createDataFrame([(n,) for n in "abcdefg"], "file_name string")
    got = {r.file_name: tuple(r)[1:] for r in cleaning.document_status(docs, spark.createDataFrame(rows, EXTRACTIONS)).collect()}
    assert got == {"a": ("clean", "llm", None), "b": ("duplicate", "llm", "a"), "c": ("failed", "llm", None),
                   "d": ("duplicate", "llm", "c"), "e": ("mismatch", "llm", None), "f": ("duplicate", "llm", "c"),
                   "g": ("no_text", None, None)}


def test_spend_known_after_the_close(spark):
    rows = [record("a", number="1", at=dt.datetime(2025, 2, 28, 23, 59)), record("b", number="2", at=dt.datetime(2025, 3, 1)),
            record("c", number="3", total=5.0, at=dt.datetime(2025, 4, 1)),
            # the earliest copy counts, whichever file is kept
            record("d", number="3", total=5.0, at=dt.datetime(2025, 1, 20)),
            record("e", number="4", date="2025-02-02", total=None, at=dt.datetime(2026, 1, 1))]
    clean = cleaning.clean_with_first_seen(spark.createDataFrame(rows, EXTRACTIONS), rates(spark))
    got = sorted(map(tuple, statistics.spend_after_close(statistics.dated(clean)).collect()))
    assert got == [(dt.date(2025, 1, 31), 15.0, 25.0, 1, (25.0 - 15.0) / 15.0 * 100), (dt.date(2025, 2, 28), 0.0, 0.0, 1, None)]


def test_retrieval_scores(spark):
    questions = spark.createDataFrame([(1, "Total of invoice INV-7?", "yes"), (2, "Total of invoice INV-8?", "yes"), (3, "Which one?", "yes"),
                                       (4, "Total of invoice INV-7?", "no")], "question_id long, question string, answerable string")
    labels = spark.createDataFrame([(1, "b"), (1, "b"), (1, "c"), (3, "z"), (4, "a")], "question_id long, chunk_id string")
    hits = spark.createDataFrame([(1, 1, "a", "X"), (1, 2, "b", "inv 7"), (1, 3, "c", "X"), (3, 1, "a", "X"), (4, 1, "a", "INV-7")],
                                 "question_id long, rank int, chunk_id string, invoice_number string")
    assert tuple(answering.retrieval_scores(questions, labels, hits).first()) == (2, 0.5, 2, 0.5, 0.25)
    assert tuple(answering.retrieval_scores(questions.limit(0), labels, hits).first()) == (0, 0.0, 0, 0.0, 0.0)
