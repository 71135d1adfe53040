"""Top-k cosine search of question vectors against the chunk index.

Spark has no vector similarity join, so blocks of questions meet blocks of
chunks in cogroups and are scored there in numpy, on the Arrow buffers as they
arrive. A group keeps one running top-k per question,
so at most ``k`` rows per question leave it; the final top-k is a per-question
window over those few rows. Groups have a fixed size, so a larger index makes
more tasks and not larger ones. Texts are not carried: join them to the hits
where they are needed.

* A question that names an invoice meets only that invoice's chunks: the work
  is the sum over invoices of questions x chunks, not all pairs.
* A question without a filter meets the whole index, block by block.
* The approximate search scans one-byte codes of the vectors instead of the
  vectors, then scores a short list per question exactly.

No side is collected or broadcast whole. Scores are rounded half-to-even to
4 decimals; of equal scores the smaller chunk_id comes first.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.vectors import cosine_score, one_byte_codes, searchable
from ledgerspark.session import ship_package

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("chunk_id", T.StringType()),
    T.StructField("invoice_number", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

_SCALE = 10_000
#: Vectors on either side of a group: about so many bytes of them, and at most so many rows.
GROUP_BYTES = 32 << 20
GROUP_ROWS = 50_000
#: Rows on either side of a group of invoices, about; a few large invoices can fall into one group.
KEYED_ROWS = 10_000
#: Questions and chunks that are compared at a time.
_QUESTIONS, _CHUNKS = 512, 2048
#: Chunks whose directions are held at a time, a multiple of ``_CHUNKS``.
_UNITS = 4 * _CHUNKS


def candidates(questions: pa.Table, q_rows, chunks: pa.Table, c_rows, scores) -> pa.Table:
    """The rows of CANDIDATE_SCHEMA for pairs given by their row numbers."""
    return pa.table({"question_id": questions["question_id"].take(pa.array(q_rows, pa.int64())).cast(pa.int64()),
                     "chunk_id": chunks["chunk_id"].take(pa.array(c_rows, pa.int64())).cast(pa.string()),
                     "invoice_number": chunks["invoice_number"].take(pa.array(c_rows, pa.int64())).cast(pa.string()),
                     "score": pa.array(scores, pa.float64())})


def _units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors' directions in single precision and squared norms in double precision."""
    units, squares = np.empty(vectors.shape, dtype=np.float32), np.empty(len(vectors))
    for i in range(0, len(vectors), _QUESTIONS):
        part = vectors[i:i + _QUESTIONS].astype(np.float64)
        squares[i:i + _QUESTIONS] = np.einsum("ij,ij->i", part, part)
        units[i:i + _QUESTIONS] = part * (1 / np.sqrt(squares[i:i + _QUESTIONS]))[:, None]
    return units, squares


def _whole_scores(cosine: np.ndarray) -> np.ndarray:
    return np.rint((1.0 + cosine) / 2.0 * _SCALE).astype(np.int64)


def _pair_cosines(q, qsq, c, csq, row, col) -> np.ndarray:
    """Cosines in double precision of single pairs, a few at a time."""
    found = [np.einsum("ij,ij->i", q[row[i:i + _CHUNKS]], c[col[i:i + _CHUNKS]].astype(np.float64)) for i in range(0, len(row), _CHUNKS)]
    return np.concatenate(found) / np.sqrt(qsq[row] * csq[col])


def _with_pairs(best: np.ndarray, row: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The best values per row after those of some pairs have joined."""
    k, rows = best.shape[1], np.unique(row)
    place, value = np.concatenate([np.repeat(rows, k), row]), np.concatenate([best[rows].ravel(), order])
    by_value = np.lexsort((value, place))
    ends = np.searchsorted(place[by_value], rows, side="right")
    best[rows] = value[by_value][ends[:, None] - np.arange(k, 0, -1)]
    return best


def top_columns(questions: np.ndarray, chunks: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of each question's best ``k`` chunks; of equal scores, the smaller number.

    Score and number are one integer, so a partial sort finds exactly ``k``.
    Once ``k`` chunks are known, the others are compared in single precision,
    and only pairs that may beat the k-th best are scored in double precision.
    Directions are computed for ``_UNITS`` chunks at a time, as those of all
    would take more memory than the vectors.
    """
    n = len(chunks)
    # By so much can a cosine in single precision be wrong.
    error = (chunks.shape[1] + 8) * 2.0**-24
    firsts = range(0, len(questions), _QUESTIONS)
    found = [np.empty((len(questions[first:first + _QUESTIONS]), 0), dtype=np.int64) for first in firsts]
    cosines = np.empty(min(len(questions), _QUESTIONS) * min(n, _CHUNKS), dtype=np.float32)
    reached = np.empty(len(cosines), dtype=bool)
    for known in range(0, n, _UNITS):
        c_units, csq = _units(chunks[known:known + _UNITS])
        for i, first in enumerate(firsts):
            q, best = questions[first:first + _QUESTIONS].astype(np.float64), found[i]
            units, qsq = _units(q)
            for start in range(known, min(n, known + _UNITS), _CHUNKS):
                c, at = chunks[start:start + _CHUNKS], start - known
                c_sq = csq[at:at + len(c)]
                if best.shape[1] == k:
                    # Later chunks lose ties, so they must round to a higher score than the k-th best.
                    needed = (2 * (best.min(axis=1) // n + 0.5) / _SCALE - 1 - error).astype(np.float32)
                    shape, size = (len(q), len(c)), len(q) * len(c)
                    cosine = np.matmul(units, c_units[at:at + len(c)].T, out=cosines[:size].reshape(shape))
                    np.greater_equal(cosine, needed[:, None], out=reached[:size].reshape(shape))
                    near = np.flatnonzero(reached[:size])
                    if len(near) * 64 < size:
                        if len(near):
                            row, col = np.divmod(near, len(c))
                            whole = _whole_scores(_pair_cosines(q, qsq, c, c_sq, row, col))
                            best = _with_pairs(best, row, whole * n + (n - 1 - start - col))
                        continue
                whole = _whole_scores((q @ c.astype(np.float64).T) / np.sqrt(np.outer(qsq, c_sq)))
                best = np.concatenate([best, whole * n + (n - 1 - start - np.arange(len(c)))], axis=1)
                if best.shape[1] > k:
                    # A copy, as a view would keep the whole row of scores.
                    best = np.partition(best, best.shape[1] - k, axis=1)[:, -k:].copy()
            found[i] = best
    best = np.concatenate(found)
    return n - 1 - best % n, best // n / _SCALE


def _in_parts(table: pa.Table, vector: str, number, then: list[str]) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The rows ordered by vector length and ``number``, that pair as one integer per row, all values, and where each row's start."""
    part = pc.list_value_length(table[vector]).to_numpy().astype(np.int64) << 32 | number
    order = pc.sort_indices(pa.table({"part": part} | {c: table[c] for c in then}), [(c, "ascending") for c in ["part", *then]])
    part = part[order.to_numpy()]
    at, vectors = np.concatenate([[0], np.cumsum(part >> 32)]), table[vector].combine_chunks()
    values = np.empty(at[-1], dtype=vectors.type.value_type.to_pandas_dtype())
    # A few rows at a time: to reorder lists, Arrow makes an eight-byte index for each of their values.
    for i in range(0, len(order), _CHUNKS):
        rows = order[i:i + _CHUNKS]
        values[at[i]:at[i + len(rows)]] = vectors.take(rows).flatten().to_numpy(zero_copy_only=False)
    return table.drop_columns([vector]).take(order), part, values, at


def _score_group(k: int, key: str | None):
    """Cogroup body: score questions against chunks, within each value of ``key`` where one is given."""
    def run(questions: pa.Table, chunks: pa.Table) -> pa.Table:
        q_number = c_number = 0
        if key and questions.num_rows and chunks.num_rows:
            known = chunks[key].unique()
            questions = questions.filter(pc.is_in(questions[key], known))
            q_number, c_number = (pc.index_in(t[key], known).to_numpy().astype(np.int64) for t in (questions, chunks))
        if not questions.num_rows or not chunks.num_rows:
            return candidates(questions, [], chunks, [], [])
        questions, q_part, q_values, q_at = _in_parts(questions, "q", q_number, [])
        chunks, c_part, c_values, c_at = _in_parts(chunks, "embedding", c_number, ["chunk_id"])
        q_rows, c_rows, scores = [], [], []
        for part in np.intersect1d(q_part, c_part):
            (qa, qb), (ca, cb) = (np.searchsorted(x, [part, part + 1]) for x in (q_part, c_part))
            cols, found = top_columns(q_values[q_at[qa]:q_at[qb]].reshape(qb - qa, -1), c_values[c_at[ca]:c_at[cb]].reshape(cb - ca, -1), k)
            q_rows.append(np.repeat(np.arange(qa, qb), cols.shape[1]))
            c_rows.append(ca + cols.ravel())
            scores.append(found.ravel())
        # A single part is not copied: with a long list per question these are as large as the vectors.
        join = lambda parts: parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else []
        return candidates(questions, join(q_rows), chunks, join(c_rows), join(scores))
    return run


def vector_rows(vectors: DataFrame, column: str) -> int:
    """How many rows a side of a group may hold, by the mean length of the vectors."""
    length = vectors.agg(F.avg(F.size(column))).first()[0] or 1
    return max(1, min(GROUP_ROWS, int(GROUP_BYTES / (4 * length + 40))))


def rank_candidates(cand: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows per question, ties by chunk_id."""
    w = Window.partitionBy("question_id").orderBy(F.col("score").desc(), F.col("chunk_id").asc())
    return (cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("question_id", "rank", "chunk_id", "invoice_number", "score"))


def in_blocks(questions: DataFrame, chunks: DataFrame, score, max_group_rows: int = 20_000) -> DataFrame:
    """Candidates that ``score(question rows, chunk rows)`` finds in every block of the whole index.

    Both sides are dealt into blocks of about ``max_group_rows`` rows by a hash
    of their id (question_id, chunk_id) and every pair of blocks is one group,
    so a chunk is sent once per question block and not per question. There are
    as many tasks as groups: few bytes can be much work here, so small groups
    are not put together.
    """
    cores = questions.sparkSession.sparkContext.defaultParallelism
    n_c, n_q = chunks.count(), questions.count()
    c_blocks = max(1, math.ceil(n_c / max_group_rows), min(cores, n_c // _CHUNKS))
    q_blocks = max(1, math.ceil(n_q / max_group_rows))
    c = chunks.select("*", F.pmod(F.xxhash64("chunk_id"), F.lit(c_blocks)).cast("int").alias("_cb"),
                      F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))).alias("_qb"))
    q = questions.select("*", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))).alias("_cb"),
                         F.pmod(F.xxhash64("question_id"), F.lit(q_blocks)).cast("int").alias("_qb"))
    q, c = (side.repartition(c_blocks * q_blocks, "_cb", "_qb").groupBy("_cb", "_qb") for side in (q, c))
    return q.cogroup(c).applyInArrow(score, CANDIDATE_SCHEMA)


def open_candidates(questions: DataFrame, chunks: DataFrame, k: int, max_group_rows: int | None = None) -> DataFrame:
    """Best-``k`` candidates of each question in every block of the whole index.

    ``questions``: question_id, q (vector). ``chunks``: chunk_id,
    invoice_number, embedding. Without ``max_group_rows``, the length of the
    vectors decides how many rows a block holds.
    """
    return in_blocks(questions.select("question_id", "q"), chunks.select("chunk_id", "invoice_number", "embedding"),
                     _score_group(k, None), max_group_rows or vector_rows(chunks, "embedding"))


def keyed_candidates(questions: DataFrame, chunks: DataFrame, key: str, k: int,
                     max_group_rows: int = KEYED_ROWS) -> DataFrame:
    """Best-``k`` candidates of each question among the chunks sharing its ``key``.

    ``questions``: question_id, q (vector), ``key``. ``chunks``: chunk_id,
    invoice_number, embedding, ``key``. Keys are hashed into buckets, enough
    that a bucket holds about ``max_group_rows`` rows of either side, and each
    bucket is one cogroup. A key holding more rows than that is split: the
    side that is too large is spread over sub-buckets by a hash of its id and
    the other side is repeated into each. Only those hot keys are listed and
    broadcast, at most ``rows / max_group_rows`` of them. A key with no chunks
    yields nothing for its questions.
    """
    spark = questions.sparkSession
    # Chunks whose key no question has are left out before anything is shuffled.
    chunks = chunks.join(questions.select(key).distinct(), key, "left_semi")
    # One job counts both sides per key; only the totals and the hot keys come back to the driver.
    counts = (chunks.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).withColumn("_side", F.lit("c"))
              .unionByName(questions.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).withColumn("_side", F.lit("q"))))
    summary = counts.agg(
        F.sum(F.when(F.col("_side") == "c", F.col("_n"))).alias("n_c"),
        F.sum(F.when(F.col("_side") == "q", F.col("_n"))).alias("n_q"),
        F.collect_list(F.when(F.col("_n") > max_group_rows, F.struct("_side", key, "_n"))).alias("hot")).first()
    n_c, n_q = summary["n_c"] or 0, summary["n_q"] or 0
    n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(max(n_c, n_q) / max_group_rows))
    key_type = chunks.schema[key].dataType

    def hot(side, name):
        rows = [(r[key], math.ceil(r["_n"] / max_group_rows)) for r in summary["hot"] if r["_side"] == side]
        schema = T.StructType([T.StructField(key, key_type), T.StructField(name, T.IntegerType())])
        return spark.createDataFrame(rows, schema)

    hot_c, hot_q = hot("c", "_n_sub"), hot("q", "_n_qsub")
    one = F.lit(1)

    def with_split(df):
        return (df.join(F.broadcast(hot_c), key, "left").join(F.broadcast(hot_q), key, "left")
                .withColumn("_n_sub", F.coalesce("_n_sub", one)).withColumn("_n_qsub", F.coalesce("_n_qsub", one))
                .withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")))

    c = with_split(chunks).select(
        "_bucket", key, "chunk_id", "invoice_number", "embedding",
        F.pmod(F.xxhash64("chunk_id"), F.col("_n_sub")).cast("int").alias("_sub"),
        F.explode(F.sequence(F.lit(0), F.col("_n_qsub") - 1)).alias("_qsub"))
    q = with_split(questions).select(
        "_bucket", key, "question_id", "q",
        F.explode(F.sequence(F.lit(0), F.col("_n_sub") - 1)).alias("_sub"),
        F.pmod(F.xxhash64("question_id"), F.col("_n_qsub")).cast("int").alias("_qsub"))
    group = ["_bucket", "_sub", "_qsub"]
    return (q.groupBy(*group).cogroup(c.groupBy(*group))
            .applyInArrow(_score_group(k, key), CANDIDATE_SCHEMA))


def _searchable_chunks(index: DataFrame) -> DataFrame:
    return index.filter(searchable(F.col("embedding"))).select("chunk_id", "invoice_number", "embedding")


def exact_topk(questions: DataFrame, index: DataFrame, k: int = 4, filter_col: str | None = None,
               max_group_rows: int | None = None) -> DataFrame:
    """Exact top-k chunks per question by (1 + cosine) / 2: question_id, rank, chunk_id, invoice_number, score.

    ``questions``: question_id, embedding (and ``filter_col``: when not null,
    only chunks whose invoice_number equals it are candidates). ``index``:
    chunk_id, invoice_number, embedding. Vectors of zero or non-finite norm,
    and chunks whose length differs from the question's, are never candidates.
    """
    ship_package(questions.sparkSession)
    filt = F.col(filter_col) if filter_col else F.lit(None).cast("string")
    q = questions.filter(searchable(F.col("embedding"))).select("question_id", F.col("embedding").alias("q"), filt.alias("_key"))
    chunks = _searchable_chunks(index)
    if not filter_col:
        return rank_candidates(open_candidates(q, chunks, k, max_group_rows), k)
    keyed = keyed_candidates(q.filter(F.col("_key").isNotNull()), chunks.withColumn("_key", F.col("invoice_number")),
                             "_key", k, max_group_rows or KEYED_ROWS)
    return rank_candidates(keyed.unionByName(open_candidates(q.filter(F.col("_key").isNull()), chunks, k, max_group_rows)), k)


def approx_topk(questions: DataFrame, index: DataFrame, k: int = 4, short_list: int = 32,
                max_group_rows: int | None = None) -> DataFrame:
    """Approximate top-k, every returned score exact; columns as in ``exact_topk``.

    Every vector is coded with one byte per value. The codes of the whole
    index are scanned for each question's ``short_list`` best chunks, and only
    those are scored with the original vectors. Groups hold twice as many rows
    as in the exact search in half the memory, so far fewer bytes are shuffled. A chunk is missed only if coding moves it
    behind ``short_list`` others.
    """
    ship_package(questions.sparkSession)
    usable = questions.filter(searchable(F.col("embedding"))).select("question_id", F.col("embedding").alias("q"))
    chunks = _searchable_chunks(index)
    # The invoice number comes with the original vectors; in the lists it would only take memory.
    coded = (chunks.withColumn("invoice_number", F.lit(None).cast("string"))
             .withColumn("embedding", one_byte_codes(F.col("embedding"))))
    listed = open_candidates(usable.withColumn("q", one_byte_codes(F.col("q"))), coded, max(k, short_list),
                             max_group_rows or 2 * vector_rows(chunks, "embedding"))
    best = rank_candidates(listed, max(k, short_list)).select("question_id", "chunk_id")
    pairs = best.join(chunks, "chunk_id").join(usable, "question_id")
    scored = pairs.withColumn("score", F.bround(cosine_score(F.col("q"), F.col("embedding")), 4))
    return rank_candidates(scored, k)
