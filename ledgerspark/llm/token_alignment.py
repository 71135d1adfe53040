"""Align the tokens of two tokenizers that cut the same texts differently.

Both tokenizers see a space and the text. Two tokens are linked where they cover
a common byte, and where both tokenizers end a token, a group of tokens ends that
covers the same bytes on both sides. Links and groups are products of sparse
0/1 matrices: tokens by bytes times bytes by tokens, and tokens by groups times
groups by tokens.

Both tokenizers always cut before a single space between visible characters. So
texts are cut there, where those are ASCII or accented Latin letters, and each
distinct piece is encoded and aligned once in a task. Corpus-wide counts take two steps: blocks of about a megabyte of text list
the linked id pairs that they hold with the number of documents, and get back
each pair's total; a text's links are places in its block's list. A block and its
pairs fit one task whatever the corpus holds, and no table of all pairs is
broadcast or collected.

Null and empty texts have no tokens. Neither has a text that a tokenizer doesn't
give back byte by byte. Special tokens' strings within texts are plain text.
Repeated rows count each; further columns don't matter. A text longer than a
block is a block of its own.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.shingles import text_blocks
from ledgerspark.llm.steps import written
from ledgerspark.llm.tokens import tokenizer_path
from ledgerspark.session import ship_package

BLOCK_BYTES = 1 << 20
#: Distinct pieces a task remembers between blocks before it starts afresh.
REMEMBERED = 150_000
#: Pieces that are encoded at a time; their encodings take many times the memory of their ids.
_ENCODED = 4096

_ALIGNED = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, groups_sha256 string, "
            "links binary, pairs array<long>, documents array<int>")
_COUNTED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, "
            "n_shared long")


# ---------------------------------------------------------- sparse matrices

@dataclass(frozen=True)
class Rows:
    """A sparse 0/1 matrix by rows: row i has ones in the columns ``columns[start[i]:start[i + 1]]``."""

    start: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_spans(cls, ends: np.ndarray) -> Rows:
        """Row i has ones from the end of row i - 1 up to ``ends[i]``."""
        return cls(np.concatenate([[0], ends]), np.arange(ends[-1] if len(ends) else 0))

    def transposed(self, n_columns: int) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        row = np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))
        return Rows(np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=n_columns))]), row[order])


def spread(start: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all entries of ``rows``, one row after the other, and the number of entries of each."""
    sizes = start[rows + 1] - start[rows]
    ends = np.cumsum(sizes)
    return np.repeat(start[rows] - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0), sizes


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting beats the hashing of ``np.unique`` on millions of numbers."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def product(a: Rows, b: Rows) -> Rows:
    """Where the product of ``a`` and ``b`` isn't zero, row by row.

    Row i of the product joins the rows of ``b`` that row i of ``a`` names;
    columns named more than once are kept once, in order.
    """
    at, sizes = spread(b.start, a.columns)
    row = np.repeat(np.repeat(np.arange(len(a.start) - 1), np.diff(a.start)), sizes)
    column = b.columns[at]
    if np.any((np.diff(row) == 0) & (np.diff(column) < 0)):
        order = np.lexsort((column, row))
        row, column = row[order], column[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(column) != 0)
    return Rows(np.searchsorted(row[new], np.arange(len(a.start))), column[new])


# ------------------------------------------------------------ two tokenizers

def _byte_of_letter() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it can be seen, else one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(seen)]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Pair:
    """A byte-level tokenizer (A) and a SentencePiece one (B), with the bytes of each token."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        letters = _byte_of_letter()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        name = self.b.id_to_piece
        self.bytes_b = [bytes([int(name(i)[3:5], 16)]) if self.b.is_byte(i) else name(i).replace("▁", " ").encode()  # <0x0A> is a byte
                        for i in range(self.b.vocab_size())]
        self.names_a, self.names_b = (pa.array(x, pa.large_binary()) for x in (self.bytes_a, self.bytes_b))
        self.size_a, self.size_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.bytes_a, self.bytes_b))

    def encode(self, pieces: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and B, the ids of pieces that begin with a space, which B adds itself, and the number of ids of each piece."""
        found = [], []
        for i in range(0, len(pieces), _ENCODED):
            part = pieces[i:i + _ENCODED]
            a = [e.ids for e in self.a.encode_batch_fast(part, add_special_tokens=False)]
            for ids, to in zip((a, self.b.encode([p[1:] for p in part], num_threads=1)), found):
                n = np.fromiter(map(len, ids), np.int64, len(ids))
                to.append((np.fromiter(chain.from_iterable(ids), np.int64, int(n.sum())), n))
        return [tuple(map(np.concatenate, zip(*parts))) for parts in found]


class Aligner:
    """Aligned pieces of texts, remembered by their number; one for each task."""

    def __init__(self, pair: Pair):
        self.pair = pair
        self.ids = max(len(pair.bytes_a), len(pair.bytes_b))
        #: Each id in writing with a comma, a bar or a semicolon behind it.
        self.writing = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(self.ids)], pa.large_binary())
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.counts = np.empty((0, 5), np.int64)  # tokens of A, of B, groups, shared-group links, 1 if it can't be given back
        self.links = Rows(np.zeros(1, np.int64), np.empty(0, np.int64))  # linked ids of each piece: A's times 2^32 plus B's
        self.tokens = Rows(np.zeros(1, np.int64), np.empty(0, np.int64))  # its tokens group by group, as places in ``writing``

    def _spelt(self, ids: np.ndarray, n: np.ndarray, names: pa.Array, sizes: np.ndarray, text: pa.Array) -> np.ndarray:
        """Which pieces of ``text`` their tokens give back byte by byte, ``n`` tokens each."""
        piece = np.repeat(np.arange(len(n)), n)
        length = pc.binary_length(text).to_numpy()
        good = np.bincount(piece, sizes[ids], len(n)) == length
        got, want = (np.frombuffer(x.buffers()[2] or b"", np.uint8) for x in (names.take(pa.array(ids[good[piece]])), text.filter(pa.array(good))))
        wrong = np.flatnonzero(got[:len(want)] != want)
        good[np.flatnonzero(good)[np.searchsorted(np.cumsum(length[good]), wrong, side="right")]] = False
        return good

    def learn(self, pieces: list[str]) -> None:
        pair = self.pair
        (ids_a, n_a), (ids_b, n_b) = pair.encode(pieces)
        text = pa.array(pieces, pa.large_string()).cast(pa.large_binary())
        good = self._spelt(ids_a, n_a, pair.names_a, pair.size_a, text) & self._spelt(ids_b, n_b, pair.names_b, pair.size_b, text)
        ids_a, ids_b = ids_a[np.repeat(good, n_a)], ids_b[np.repeat(good, n_b)]
        n_a, n_b = n_a * good, n_b * good
        # All new pieces lie behind each other, so one product aligns them all.
        ends_a, ends_b = np.cumsum(pair.size_a[ids_a]), np.cumsum(pair.size_b[ids_b])
        links = product(Rows.of_spans(ends_a), Rows.of_spans(ends_b).transposed(int(ends_a[-1]) if len(ends_a) else 0))
        also_in = lambda x, y: np.append(y, -1)[np.searchsorted(y, x)] == x
        closes_a, closes_b = also_in(ends_a, ends_b), also_in(ends_b, ends_a)  # tokens that end a group
        ends = ends_a[closes_a]
        in_a, in_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        one_each = lambda groups: Rows(np.arange(len(groups) + 1), groups)
        shared = product(one_each(in_a), one_each(in_b).transposed(len(ends)))
        # Back to pieces: each token's, and so each link's and each group's.
        piece_a = np.repeat(np.arange(len(pieces)), n_a)
        size = lambda rows: np.bincount(piece_a, np.diff(rows.start), len(pieces)).astype(np.int64)
        last_a, last_b = (np.searchsorted(x, np.arange(len(ends)), side="right") for x in (in_a, in_b))
        n_groups = np.bincount(piece_a[last_a - 1], minlength=len(pieces))
        tokens = np.empty(len(ids_a) + len(ids_b), np.int64)
        tokens[np.arange(len(ids_a)) + np.concatenate([[0], last_b])[in_a]] = ids_a + self.ids * closes_a
        tokens[np.arange(len(ids_b)) + last_a[in_b]] = ids_b + 2 * self.ids * closes_b
        more = lambda old, sizes, columns: Rows(np.concatenate([old.start, old.start[-1] + np.cumsum(sizes)]), np.concatenate([old.columns, columns]))
        self.tokens = more(self.tokens, n_a + n_b, tokens)
        self.links = more(self.links, size(links), (np.repeat(ids_a, np.diff(links.start)) << 32) + ids_b[links.columns])
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups, size(shared), ~good], axis=1)])
        self.number.update(zip(pieces, range(len(self.number), len(self.number) + len(pieces))))

    def group_digests(self, pieces: np.ndarray, starts: np.ndarray) -> list[str]:
        """For each text, from ``starts`` in ``pieces``, the SHA-256 of its groups written as ``a1,a2|b1;a3|b2``."""
        at, sizes = spread(self.tokens.start, pieces)
        written_out = self.writing.take(pa.array(self.tokens.columns[at]))
        _, ends, data = written_out.buffers()
        data = memoryview(data or b"")
        ends = np.frombuffer(ends, np.int64)[np.concatenate([[0], np.cumsum(sizes)])[starts]].tolist() if len(at) else [0] * len(starts)
        return [hashlib.sha256(data[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(ends[:-1], ends[1:])]


_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
#: First byte of the characters from U+00C0 to U+00FF, all visible; it is no part of others.
_ACCENTED = 0xC3


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The block's texts cut before single spaces between visible characters up to U+00FF, and each text's first piece."""
    gap = np.flatnonzero(data[1:-1] == 32) + 1
    before, after = data[gap - 1], data[gap + 1]
    gap = gap[(_VISIBLE[before] | (data[gap - 2] == _ACCENTED)) & (_VISIBLE[after] | (after == _ACCENTED))]
    bounds = distinct(np.concatenate([gap, offsets]))
    cut = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
    return cut, np.searchsorted(bounds, offsets)


def _align_block(aligner: Aligner, block: int, ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    """A row for each text of the block, and a last row with the linked pairs of its pieces."""
    empty = np.diff(offsets) == 0
    pieces, first = _pieces(np.insert(data, offsets[:-1], 32), offsets + np.arange(len(offsets)))  # a space before each text
    coded = pieces.dictionary_encode()
    own = coded.dictionary.to_pylist()
    if len(aligner.number) + len(own) > REMEMBERED:
        aligner.forget()
    if new := [p for p in own if p not in aligner.number]:
        aligner.learn(new)
    known = np.fromiter(map(aligner.number.__getitem__, own), np.int64, len(own))
    which = coded.indices.to_numpy()
    text = np.repeat(np.arange(len(ids)), np.diff(first))
    # Texts with a piece that can't be given back have no pieces at all.
    lost = empty | (np.bincount(text, aligner.counts[known, 4][which], len(ids)) > 0)
    keep = ~lost[text]
    own_number, text = which[keep], text[keep]
    which = known[own_number]
    starts = np.searchsorted(text, np.arange(len(ids) + 1))
    at, sizes = spread(aligner.links.start, known)
    pairs = distinct(aligner.links.columns[at])
    # Places in the list of pairs are looked up once for each distinct piece.
    place = np.searchsorted(pairs, aligner.links.columns[at])
    at, sizes = spread(np.concatenate([[0], np.cumsum(sizes)]), own_number)
    links = place[at]
    # In how many texts each pair is linked: once for each text, however often it occurs there.
    held = distinct(np.repeat(text, sizes) * max(1, len(pairs)) + links)
    documents = np.bincount(held % max(1, len(pairs)), minlength=len(pairs))
    totals = np.zeros((len(which) + 1, 5), np.int64)
    totals[1:, :4] = np.cumsum(aligner.counts[which, :4], axis=0)
    totals[1:, 4] = np.cumsum(sizes)
    ends = totals[starts, 4]
    totals = totals[starts[1:]] - totals[starts[:-1]]
    kind = np.dtype("<u2" if len(pairs) <= 1 << 16 else "<u4")
    places = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer((ends * kind.itemsize).astype(np.int32)),
                                                           pa.py_buffer(links.astype(kind))])
    n = len(ids)
    last = lambda values, kind: pa.array([None] * n + [values], pa.list_(kind))
    column = lambda i: pa.array(np.append(totals[:, i], 0))
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(n + 1, block)), pa.concat_arrays([ids.cast(pa.int64()), pa.nulls(1, pa.int64())]),
        column(0), column(1), column(2), column(4), column(3), pa.array([*aligner.group_digests(which, starts), None], pa.string()),
        pa.concat_arrays([places, pa.nulls(1, pa.binary())]), last(pairs, pa.int64()), last(documents, pa.int32())],
        [c.split()[0] for c in _ALIGNED.split(", ")])


def align(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align all texts of ``docs`` and write the result: a row for each text, and one for each block with its linked pairs."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(Pair(path_a, path_b))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                n = len(offsets) - 1
                yield _align_block(aligner, block, batch.column(0).slice(at, n), data, offsets)
                at, block = at + n, block + 1

    return written(docs.select("doc_id", "text").mapInArrow(run, _ALIGNED), "aligned")


# --------------------------------------------------------- corpus-wide counts

def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each block and place in its list of pairs: in how many texts of the corpus the pair is linked, and if none of its A id is in more."""
    listed = aligned.filter("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "p"))
    listed = listed.select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.documents").alias("n"))
    counts = written(listed.groupBy("pair").agg(F.sum("n").alias("total")), "pair-counts")
    a = F.shiftright("pair", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("total").alias("most"))  # at most one row for each id of A's vocabulary
    rated = counts.withColumn("a", a).join(F.broadcast(most), "a").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    return listed.select("block", "place", "pair").join(rated, "pair").select("block", "place", "total", "best")


def alignment_summary(aligned: DataFrame) -> DataFrame:
    """One row for each text: its tokens, groups and links, and how common its links are in the corpus."""
    def run(texts: pa.Table, counts: pa.Table) -> pa.Table:
        place = counts["place"].to_numpy()
        value = np.zeros((len(place), 2), np.int64)
        value[place, 0], value[place, 1] = counts["best"].to_numpy(), counts["total"].to_numpy()
        n, size = texts["n_links"].to_numpy(), pc.binary_length(texts["links"]).to_numpy()
        links = np.frombuffer(b"".join(texts["links"].to_pylist()), "<u2" if size.sum() == 2 * n.sum() else "<u4")
        sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(value[links], axis=0)])
        ends = np.cumsum(n)
        of_text = sums[ends] - sums[ends - n]
        columns = {c: texts[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_shared")}
        columns |= {"n_best": pa.array(of_text[:, 0]), "count_sum": pa.array(of_text[:, 1])}
        return pa.table({c.split()[0]: columns[c.split()[0]] for c in _COUNTED.split(", ")})

    counts = pair_counts(aligned).withColumnRenamed("block", "counted_block")
    return aligned.filter("links IS NOT NULL").drop("pairs", "documents").groupBy("block").cogroup(counts.groupBy("counted_block")).applyInArrow(run, _COUNTED)


def document_alignment(spark, tables_dir: str) -> DataFrame:
    """Align two public tokenizers on all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return alignment_summary(align(docs, tokenizer_path(), tokenizer_path(name="piece_bpe_32k.model")))
