import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerspark.operators.knn import _score_group, approx_topk, exact_topk, open_candidates, top_columns
from ledgerspark.operators import index as index_ops
from ledgerspark.sources.tables import read_table


def brute_force(questions, chunks, k=4, filters=None):
    out = {}
    for qi, qv in questions:
        q = np.asarray(qv, dtype=np.float64)
        scored = []
        for cid, inv, cv in chunks:
            c = np.asarray(cv, dtype=np.float64)
            if len(c) != len(q) or np.linalg.norm(c) == 0:
                continue
            if filters and filters.get(qi) is not None and filters[qi] != inv:
                continue
            s = round((1 + q @ c / (np.linalg.norm(q) * np.linalg.norm(c))) / 2, 4)
            scored.append((-s, cid))
        out[qi] = [cid for _, cid in sorted(scored)[:k]]
    return out


def test_exact_topk_matches_brute_force_with_ties_zero_vectors_and_filters(spark):
    rng = np.random.default_rng(3)
    chunks = [(f"c{i:03d}", f"I{i % 5}", rng.normal(size=8).round(1).tolist()) for i in range(120)]
    chunks.append(("dup", "I1", chunks[0][2]))
    chunks.append(("zero", "I1", [0.0] * 8))
    chunks.append(("short", "I1", [1.0] * 4))
    questions = [(i, rng.normal(size=8).tolist()) for i in range(15)] + [(99, chunks[0][2])]
    filters = {i: (f"I{i % 5}" if i % 3 == 0 else None) for i, _ in questions}
    filters[7] = "missing"
    idx = spark.createDataFrame([(c, i, "text", v) for c, i, v in chunks],
                                "chunk_id string, invoice_number string, chunk_text string, embedding array<float>")
    q = spark.createDataFrame([(i, v, filters[i]) for i, v in questions], "question_id long, embedding array<float>, f string")
    # float32 storage, so compare against the stored values
    stored = [(r.chunk_id, r.invoice_number, list(r.embedding)) for r in idx.collect()]
    qstored = [(r.question_id, list(r.embedding)) for r in q.collect()]
    for filt in (None, "f"):
        got = {}
        for r in exact_topk(q, idx, k=4, filter_col=filt).orderBy("question_id", "rank").collect():
            got.setdefault(r.question_id, []).append(r.chunk_id)
        want = brute_force(qstored, stored, filters=filters if filt else None)
        want = {k: v for k, v in want.items() if v}
        assert got == want


def test_exact_topk_in_blocks_equals_one_block(spark):
    rng = np.random.default_rng(5)
    idx = spark.createDataFrame([(f"c{i}", "I", "t", rng.normal(size=6).tolist()) for i in range(50)],
                                "chunk_id string, invoice_number string, chunk_text string, embedding array<float>")
    q = spark.createDataFrame([(i, rng.normal(size=6).tolist()) for i in range(40)], "question_id long, embedding array<float>")
    one = sorted(map(tuple, exact_topk(q, idx).collect()))
    blocks = sorted(map(tuple, exact_topk(q, idx, max_group_rows=7).collect()))
    assert one == blocks


def test_approx_topk_recall_on_the_index(spark, sf001):
    current, _ = index_ops.vector_upsert(read_table(spark, sf001, "chunk_vectors"))
    questions = read_table(spark, sf001, "questions").select("question_id", "embedding")
    idx = current.select("chunk_id", "invoice_number", "chunk_text", "embedding")
    exact = exact_topk(questions, idx)
    approx = approx_topk(questions, idx)
    fourth = exact.groupBy("question_id").agg(F.min("score").alias("kth"))
    j = approx.join(fourth, "question_id")
    total, good = j.count(), j.filter(F.col("score") >= F.col("kth")).count()
    assert total == exact.count()
    assert good / total >= 0.9


def test_filtered_topk_with_hot_keys_split_over_buckets_equals_brute_force(spark):
    # One invoice holds most chunks and most questions; tiny groups force both sides to be split.
    rng = np.random.default_rng(11)
    chunks = [(f"h{i:03d}", "HOT", rng.normal(size=6).tolist()) for i in range(60)]
    chunks += [(f"c{i:03d}", f"I{i % 4}", rng.normal(size=6).tolist()) for i in range(20)]
    chunks.append(("hz", "HOT", [0.0] * 6))
    questions = [(i, rng.normal(size=6).tolist()) for i in range(30)]
    filters = {i: ("HOT" if i < 20 else (f"I{i % 4}" if i < 27 else None)) for i, _ in questions}
    filters[28] = "NONE"
    idx = spark.createDataFrame([(c, i, "text", v) for c, i, v in chunks],
                                "chunk_id string, invoice_number string, chunk_text string, embedding array<float>")
    q = spark.createDataFrame([(i, v, filters[i]) for i, v in questions], "question_id long, embedding array<float>, f string")
    stored = [(r.chunk_id, r.invoice_number, list(r.embedding)) for r in idx.collect()]
    qstored = [(r.question_id, list(r.embedding)) for r in q.collect()]
    want = {k: v for k, v in brute_force(qstored, stored, filters=filters).items() if v}
    for max_rows in (3, 20_000):
        got = {}
        for r in exact_topk(q, idx, k=4, filter_col="f", max_group_rows=max_rows).orderBy("question_id", "rank").collect():
            got.setdefault(r.question_id, []).append(r.chunk_id)
        assert got == want


def test_approx_topk_scores_are_exact_and_a_full_short_list_is_exact(spark):
    rng = np.random.default_rng(2)
    rows = [(f"c{i}", "I", "t", rng.normal(size=5).tolist()) for i in range(90)]
    rows += [("short", "I", "t", [1.0, 2.0]), ("short2", "I", "t", [2.0, 1.0]), ("zero", "I", "t", [0.0] * 5)]
    idx = spark.createDataFrame(rows, "chunk_id string, invoice_number string, chunk_text string, embedding array<float>")
    q = spark.createDataFrame([(i, rng.normal(size=5).tolist()) for i in range(12)] + [(50, [1.0, 1.5]), (51, [0.0] * 5), (52, None)],
                              "question_id long, embedding array<float>")
    exact = sorted(map(tuple, exact_topk(q, idx).collect()))
    assert sorted(map(tuple, approx_topk(q, idx, short_list=93, max_group_rows=7).collect())) == exact
    some = approx_topk(q, idx, short_list=4).collect()
    truth = {(r.question_id, r.chunk_id): r.score for r in exact_topk(q, idx, k=90).collect()}
    assert all(truth[(r.question_id, r.chunk_id)] == r.score for r in some)
    assert len(some) == len(exact) == 12 * 4 + 2


def test_a_larger_index_makes_more_tasks_and_not_larger_ones(spark):
    rng = np.random.default_rng(5)
    idx = spark.createDataFrame([(f"c{i}", "I", rng.normal(size=6).tolist()) for i in range(50)],
                                "chunk_id string, invoice_number string, embedding array<float>")
    q = spark.createDataFrame([(i, rng.normal(size=6).tolist()) for i in range(40)], "question_id long, q array<float>")
    assert open_candidates(q, idx, 4, max_group_rows=10).rdd.getNumPartitions() == 5 * 4


def test_scoring_a_block_takes_little_memory_and_finds_the_best_with_ties():
    rng = np.random.default_rng(8)
    questions = rng.normal(size=(3000, 16)).astype(np.float32)
    chunks = np.tile(rng.normal(size=(3000, 16)), (4, 1)).astype(np.float32)  # every vector comes four times
    tracemalloc.start()
    columns, scores = top_columns(questions, chunks, 6)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6
    q, c = questions[::100].astype(np.float64), chunks.astype(np.float64)
    cosine = q @ c.T / np.outer(np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1))
    exact = np.rint((1 + cosine) / 2 * 10_000) / 10_000
    for row, found, score in zip(exact, columns[::100], scores[::100]):
        want = np.lexsort((np.arange(len(c)), -row))[:6]
        assert sorted(found.tolist()) == sorted(want.tolist())
        assert (row[found] == score).all()


def test_scoring_a_group_of_codes_copies_their_vectors_only_once():
    rng = np.random.default_rng(9)
    codes = rng.integers(-127, 128, (40_000, 256), dtype=np.int8)

    def rows(vectors, name, **ids):
        lists = pa.ListArray.from_arrays(np.arange(0, vectors.size + 1, vectors.shape[1], dtype=np.int32), vectors.ravel())
        return pa.table(ids | {name: lists})

    # Ids in falling order, so that the rows have to be reordered.
    chunks = rows(codes, "embedding", chunk_id=[f"c{i:05d}" for i in range(len(codes), 0, -1)], invoice_number=pa.nulls(len(codes), pa.string()))
    questions = rows(codes[:600], "q", question_id=np.arange(600))
    usual, pool = pa.default_memory_pool(), pa.system_memory_pool()  # Nothing else has used the second pool.
    pa.set_memory_pool(pool)
    tracemalloc.start()
    try:
        found = _score_group(3, None)(questions, chunks)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(usual)
    assert pool.max_memory() < 2 * codes.nbytes
    assert peak < 6 * codes.nbytes
    best = {}
    for row in found.to_pylist():
        best.setdefault(row["question_id"], []).append((-row["score"], row["chunk_id"]))
    sample = codes[:600:50].astype(np.float64)
    cosine = sample @ codes.T.astype(np.float64) / np.outer(np.linalg.norm(sample, axis=1), np.linalg.norm(codes.astype(np.float64), axis=1))
    for i, scores in zip(range(0, 600, 50), np.rint((1 + cosine) / 2 * 10_000) / 10_000):
        want = sorted((-score, f"c{len(codes) - j:05d}") for j, score in enumerate(scores.tolist()))[:3]
        assert sorted(best[i]) == want
