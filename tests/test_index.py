import math

from pyspark.sql import functions as F

from ledgerspark.operators import index

SCHEMA = "chunk_id string, invoice_number string, chunk_text string, embedding array<float>, batch_no int, indexed_at timestamp_ntz"


def test_chunk_count_is_ceil_of_length_over_step(spark):
    texts = ["a" * n for n in [1, 449, 450, 451, 500, 900, 901, 1400]] + ["  spaced \n\n out  text " * 40, "", "   "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.size(index.chunk_text(F.col("t")))).collect()]
    expected = []
    for t in texts:
        c = " ".join(t.split())
        expected.append(math.ceil(len(c) / 450) if c else 0)
    assert got == expected


def test_chunks_overlap_and_are_stripped(spark):
    text = "x" * 449 + " " + "y" * 500
    df = spark.createDataFrame([(text,)], "t string")
    chunks = df.select(index.chunk_text(F.col("t"))).first()[0]
    assert chunks[0] == "x" * 449 + " " + "y" * 50
    assert chunks[1] == "y" * 500 and len(chunks) == 3 and chunks[2] == "y" * 50


def test_replay_refuses_batches_with_repeated_ids(spark):
    rows = [("a", "I1", "t1", [1.0, 0.0], 1, None), ("b", "I1", "t2", [0.0, 1.0], 1, None),
            ("a", "I1", "t3", [1.0, 1.0], 2, None),
            ("b", "I1", "bad", [1.0, 1.0], 3, None), ("b", "I1", "bad2", [1.0, 1.0], 3, None),
            ("c", "I2", "t4", [0.0, 0.0], 4, None)]
    batches = spark.createDataFrame(rows, SCHEMA)
    current, refused = index.vector_upsert(batches)
    assert sorted((r.chunk_id, r.chunk_text, r.batch_no) for r in current.collect()) == [
        ("a", "t3", 2), ("b", "t2", 1), ("c", "t4", 4)]
    assert [r.batch_no for r in refused.collect()] == [3]
    report = {r.batch_no: (r.rows, r.refused, r.added, r.replaced) for r in index.index_batch_report(batches).collect()}
    assert report == {1: (2, False, 2, 0), 2: (1, False, 0, 1), 3: (2, True, 0, 0), 4: (1, False, 1, 0)}
    again = index.newest_chunks(current.unionByName(index.accepted_batches(batches)[0]))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, current.collect()))


def test_vector_check_reasons(spark):
    rows = [("z", "I", "t", [0.0, 0.0, 0.0], 1, None), ("n", "I", "t", [1.0, float("nan"), 0.0], 1, None),
            ("l", "I", "t", [1.0, 0.0], 1, None), ("ok", "I", "t", [1.0, 0.0, 0.0], 1, None),
            ("ok2", "I", "t", [0.0, 1.0, 0.0], 1, None)]
    got = {r.chunk_id: r.reason for r in index.index_vector_check(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"z": "zero", "n": "non_finite", "l": "length"}
