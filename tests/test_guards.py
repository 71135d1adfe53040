from pyspark.sql import functions as F

from ledgerspark.functions.grounding import faithful, names_in, question_invoice_number
from ledgerspark.operators import answering


def test_question_filter(spark):
    qs = ["What is the total of INV-24990?", "total for inv 24990 please", "and INV24990?", "Invoice 123 date",
          "INV-123456789 is long", "no number here", "invoice-77 vendor"]
    df = spark.createDataFrame([(q,) for q in qs], "q string")
    got = [r[0] for r in df.select(question_invoice_number(F.col("q"))).collect()]
    assert got == ["INV-24990", "inv-24990", "INV24990", "INV-123", "INV-1234567", None, "INV-77"]


def test_faithfulness(spark):
    ctx = "Acme Corp invoice INV-1 total 1,250.00 USD issued by Jane Roe"
    rows = [("I don't know", True), ("  i don't KNOW ", True), ("The total is 1250.00", True),
            ("The total is 12", True), ("The total is 99", False), ("Jane signed it", True),
            ("Bob signed it", False), ("Invoice Total Amount", True), ("no numbers or names", True)]
    df = spark.createDataFrame([(a, ctx) for a, _ in rows], "a string, c string")
    got = [r[0] for r in df.select(faithful(F.col("a"), F.col("c"))).collect()]
    assert got == [e for _, e in rows]


def test_person_guard(spark):
    questions = spark.createDataFrame([(1, "Who is the CEO of Acme?"), (2, "Who signed?"), (3, "What is the total?"),
                                       (4, "whoever knows")], "question_id long, question string")
    parsed = spark.createDataFrame([
        (1, "v", "Acme Corp", [], True), (2, "v", "It was Jane Roe", [], True), (3, "v", "12", [], True),
        (4, "v", "x", [], True)], "question_id long, prompt_version string, answer string, sources array<string>, parsed boolean")
    got = {r.question_id: (r.asks_person, r.refuse) for r in answering.person_guard(questions, parsed).collect()}
    assert got == {1: (True, True), 2: (True, False), 3: (False, False), 4: (False, False)}


def test_known_vendor_names_do_not_count_as_persons(spark):
    df = spark.createDataFrame([("Pied Piper Llc and Jane Roe",)], "a string")
    assert df.select(names_in(F.col("a"))).first()[0] == ["Jane Roe"]


class ScriptedAnswerer:
    """A stand-in QA model with made-up answers keyed on the question text."""

    def __call__(self, messages):
        user = messages[-1]["content"]
        if "crash" in user:
            raise RuntimeError("model crashed")
        if "CEO" in user:
            return '{"answer": "John Smith", "sources": ["INV-1#0"]}'
        return "Sure: {'answer': 'The total is USD 10.00', 'sources': ['INV-1#0', '', null]}"


def scripted_answerer():
    return ScriptedAnswerer()


def test_live_answers_are_guarded_grounded_and_refused_without_context(spark, tmp_path):
    from ledgerspark.operators import answering

    # Made-up index and questions for the test.
    index = spark.createDataFrame(
        [("INV-1#0", "INV-1", "ACME LTD Invoice No: INV-1 Total Due: USD 10.00", [1.0, 0.0]),
         ("INV-2#0", "INV-2", "OTHER CO Total Due: EUR 5.00", [0.0, 1.0])],
        "chunk_id string, invoice_number string, chunk_text string, embedding array<float>")
    questions = spark.createDataFrame(
        [(1, "What is the total of INV-1?", [1.0, 0.1]), (2, "Who is the CEO of INV-1?", [1.0, 0.0]),
         (3, "What is the total of INV-9?", [1.0, 0.0]), (4, "crash on INV-2", [0.0, 1.0]),
         (5, "Any invoice?", None)],
        "question_id long, question string, embedding array<float>")
    out = answering.answer_with_model(questions, index, scripted_answerer, str(tmp_path))
    got = {r.question_id: (r.answer, list(r.sources), r.context_found) for r in out.collect()}
    refusal = ("I don't know", [], False)
    assert got == {1: ("The total is USD 10.00", ["INV-1#0"], True), 2: refusal, 3: refusal, 4: refusal, 5: refusal}
    called = {r.question_id for r in spark.read.parquet(str(tmp_path / "replies")).collect()}
    assert called == {1, 2, 4}
