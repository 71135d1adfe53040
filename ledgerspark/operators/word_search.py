"""Search the chunk index by words, and by words and meaning at once.

Exact numbers and names are found by words, similar text by its vector. A word
is a run of letters and digits, whatever their case. A chunk scores more for
rarer words of the question, for more frequent ones in the chunk, and for being
short (the BM25 formula).

Common words occur in most chunks and most questions, so joining the two on
words would pair nearly everything. Blocks of questions meet blocks of chunks
instead, as in the vector search, and only the best chunks per question leave a
block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.knn import candidates, exact_topk, in_blocks, rank_candidates
from ledgerspark.session import ship_package

#: How fast further occurrences of a word stop counting, and how much a chunk's length does.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Added to a rank before it is inverted, so that the first few places differ little.
RANK_OFFSET = 60
_SCALE = 1_000_000
#: Rows on either side of a group.
WORD_ROWS = 20_000


def words(text: Column | str) -> Column:
    """The words of a text in order, in lower case; none for null."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.array().cast("array<string>"))


def _flat(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """All list items of a column, and where each row's start."""
    return pa.concat_arrays([x.flatten() for x in column.chunks]), np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy())])


def _postings(words: pa.ChunkedArray, asked: pa.Array, mean_length: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunk rows and their weights, ordered by number of the asked word, and where each word's rows start."""
    n, (items, at) = len(words), _flat(words)
    number = pc.index_in(items, asked).fill_null(-1).to_numpy()
    known = np.flatnonzero(number >= 0)
    pairs, times = np.unique(number[known].astype(np.int64) * n + np.searchsorted(at, known, side="right") - 1, return_counts=True)
    word, row = np.divmod(pairs, n)
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * np.diff(at)[row] / mean_length)
    return row, (SATURATION + 1) * times / (times + damping), np.searchsorted(word, np.arange(len(asked) + 1))


def _score_words(k: int, mean_length: float):
    """Cogroup body: each question's best ``k`` chunks of a block by their common words."""
    def run(questions: pa.Table, chunks: pa.Table) -> pa.Table:
        if not questions.num_rows or not chunks.num_rows:
            return candidates(questions, [], chunks, [], [])
        chunks, n = chunks.sort_by("chunk_id"), chunks.num_rows
        terms, at = _flat(questions["terms"])
        word, rarity = terms.field("word"), terms.field("rarity").to_numpy()
        asked = word.unique()
        number = pc.index_in(word, asked).to_numpy()
        row, weight, start = _postings(chunks["words"], asked, mean_length)
        q_rows, c_rows, scores = [], [], []
        for question in range(questions.num_rows):
            score = np.zeros(n)
            for i in range(at[question], at[question + 1]):
                part = slice(start[number[i]], start[number[i] + 1])
                score[row[part]] += rarity[i] * weight[part]
            rounded = np.rint(score * _SCALE).astype(np.int64)
            hits = np.flatnonzero(rounded)
            # Score and place in chunk_id order are one integer, so a partial sort finds exactly k.
            order = rounded[hits] * n + (n - 1 - hits)
            order = np.partition(order, len(order) - k)[-k:] if len(order) > k else order
            q_rows.append(np.full(len(order), question))
            c_rows.append(n - 1 - order % n)
            scores.append(order // n / _SCALE)
        return candidates(questions, np.concatenate(q_rows), chunks, np.concatenate(c_rows), np.concatenate(scores))
    return run


def word_topk(questions: DataFrame, index: DataFrame, k: int = 4, max_group_rows: int = WORD_ROWS) -> DataFrame:
    """The ``k`` chunks per question that share the most telling words: question_id, rank, chunk_id, invoice_number, score.

    ``questions``: question_id, question. ``index``: chunk_id, invoice_number,
    chunk_text. Scores are rounded to 6 decimals, ties go to the smaller
    chunk_id, and chunks without a common word are no hits.
    """
    ship_package(questions.sparkSession)
    chunks = index.select("chunk_id", "invoice_number", words("chunk_text").alias("words")).filter(F.size("words") > 0)
    # Chunks without words are no hits, but count in the number of chunks and the mean length.
    size = index.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size(words("chunk_text"))).alias("mean_length")).first()
    asked = questions.select("question_id", F.explode(F.array_distinct(words("question"))).alias("word"))
    holding = (chunks.select(F.explode(F.array_distinct("words")).alias("word"))
               .join(asked.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    rarity = F.log1p((size["n"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    terms = asked.join(holding, "word").groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("word", rarity.alias("rarity")))).alias("terms"))
    return rank_candidates(in_blocks(terms, chunks, _score_words(k, size["mean_length"]), max_group_rows), k)


def hybrid_topk(questions: DataFrame, index: DataFrame, k: int = 4, short_list: int = 50,
                max_group_rows: int | None = None) -> DataFrame:
    """The ``k`` best chunks per question by words and meaning together; columns as in ``word_topk``.

    Each search lists its ``short_list`` best chunks, and a chunk scores the sum
    of 1 / (60 + rank) over the lists that hold it. So the two need no common
    scale. Questions without a usable vector are searched by words alone, and
    those without words by their vector.
    """
    lists = exact_topk(questions.select("question_id", "embedding"), index, short_list, max_group_rows=max_group_rows).unionByName(
        word_topk(questions, index, short_list, max_group_rows or WORD_ROWS))
    merged = lists.groupBy("question_id", "chunk_id", "invoice_number").agg(F.sum(1 / (RANK_OFFSET + F.col("rank"))).alias("score"))
    return rank_candidates(merged, k)
