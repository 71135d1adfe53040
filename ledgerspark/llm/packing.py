"""Pack tokenized documents into as few training sequences of fixed length as possible.

Documents longer than a sequence are cut into full sequences, with the
remainder in front. All pieces are dealt at random into groups of bounded
size, and each group is packed on its own: first by best fit, largest first,
then by a local search that works on the emptiest sequence. It moves pieces to
other underfull sequences, or exchanges one for a smaller one, or for two that
are smaller together. Every step makes the fuller sequence fuller (the sum of
squared fills grows) until sequences run empty. A group leaves about one
sequence underfull, whatever the size of the table.

Null and empty texts are a single end token. Repeated rows are packed like
any others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.steps import written
from ledgerspark.llm.tokens import encoder, tokenizer_path
from ledgerspark.session import ship_package

CAPACITY = 2048
GROUP_PIECES = 20_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: number, first token, length and CRC-32 of the ids (32-bit little-endian)."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1))):
                data = ids.astype("<u4").tobytes()
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for k, end in enumerate(ends):
                    start = max(0, end - capacity) if k else 0
                    rows.append((doc, k, start, end - start, zlib.crc32(data[4 * start:4 * end])))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


class _Bins:
    """Sequences of one group, with the pieces' places as arrays."""

    def __init__(self, sizes: np.ndarray, capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.bin = np.zeros(len(sizes), dtype=np.int64)
        self.gap: list[int] = []
        self._best_fit()
        self.gap = np.array(self.gap, dtype=np.int64)

    def _best_fit(self) -> None:
        """Put the largest remaining piece where it leaves the least room."""
        by_gap: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        gaps = 0  # bit g is set while some sequence has g tokens of room
        for i in np.argsort(-self.sizes, kind="stable").tolist():
            size = int(self.sizes[i])
            fitting = gaps >> size
            if fitting:
                gap = size + (fitting & -fitting).bit_length() - 1
                b = by_gap[gap].pop()
                if not by_gap[gap]:
                    gaps &= ~(1 << gap)
            else:
                gap, b = self.capacity, len(self.gap)
                self.gap.append(0)
            self.bin[i], left = b, gap - size
            self.gap[b] = left
            if left:
                by_gap[left].append(b)
                gaps |= 1 << left

    def _put(self, i: int, b: int) -> None:
        self.gap[self.bin[i]] += self.sizes[i]
        self.gap[b] -= self.sizes[i]
        self.bin[i] = b

    def _place(self, i: int, open_items: np.ndarray, tried: int) -> bool:
        """Take piece ``i`` out of the sequence being emptied, or make what it holds smaller."""
        size = self.sizes[i]
        others = open_items[(self.bin[open_items] != tried)]
        gaps = self.gap[self.bin[others]]
        fits = np.flatnonzero(gaps >= size)
        if len(fits):
            self._put(i, int(self.bin[others[fits[np.argmin(gaps[fits])]]]))
            return True
        room = gaps + self.sizes[others]
        smaller = np.flatnonzero((room >= size) & (self.sizes[others] < size))
        if len(smaller):
            j = int(others[smaller[np.argmin(room[smaller])]])
            home = int(self.bin[j])
            self._put(j, tried)
            self._put(i, home)
            return True
        # for each piece, the smallest other piece of its sequence that makes enough room with it
        place = self.bin[others] * (self.capacity + 1) + self.sizes[others]
        order = np.argsort(place, kind="stable")
        a, place = others[order], place[order]
        least = np.maximum(size - self.gap[self.bin[a]] - self.sizes[a], 0)
        partner = np.searchsorted(place, self.bin[a] * (self.capacity + 1) + least)
        partner += partner == np.arange(len(a))
        a, partner = a[partner < len(a)], partner[partner < len(a)]
        b = others[order[partner]]
        two = self.sizes[a] + self.sizes[b]
        pairs = np.flatnonzero((self.bin[a] == self.bin[b]) & (two < size))
        if len(pairs):
            p = pairs[np.argmin((self.gap[self.bin[a]] + two)[pairs])]
            home = int(self.bin[a[p]])
            self._put(int(a[p]), tried)
            self._put(int(b[p]), tried)
            self._put(i, home)
            return True
        return False

    def search(self) -> None:
        """Work on underfull sequences, emptiest first, as long as pieces can leave them."""
        waiting = np.flatnonzero(self.gap > 0)
        for tried in waiting[np.argsort(-self.gap[waiting], kind="stable")].tolist():
            moved = True
            while moved and 0 < self.gap[tried] < self.capacity:
                open_items = np.flatnonzero(self.gap[self.bin] > 0)
                if self.sizes[open_items].sum() > self.capacity * (len(np.unique(self.bin[open_items])) - 1):
                    return  # what is left fills all its sequences but a part of one
                own = open_items[self.bin[open_items] == tried]
                moved = any(self._place(int(i), open_items, tried) for i in own[np.argsort(-self.sizes[own])])


def pack_sizes(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The sequence number of each piece; no sequence holds more than ``capacity``."""
    bins = _Bins(np.asarray(sizes, dtype=np.int64), capacity)
    bins.search()
    return bins.bin


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (as ``cut`` makes them, written once) with sequence_id and the offset in the sequence."""
    ship_package(pieces.sparkSession)
    groups = max(1, -(-pieces.count() // group_pieces))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sizes = table["length"].to_numpy()
        bins = pack_sizes(sizes, capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(sizes[order])
        first = np.flatnonzero(np.diff(bins[order], prepend=-1))
        begins = ends - sizes[order]
        offsets = np.empty(len(sizes), dtype=np.int64)
        offsets[order] = begins - np.repeat(begins[first], np.diff(np.append(first, len(sizes))))
        number = bins + (table["group"].to_numpy().astype(np.int64) << 32)
        return table.drop_columns("group").append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offsets))

    # The row's number deals out equal rows too, however many there are.
    row = F.monotonically_increasing_id()
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", row), F.lit(groups)).cast("int"))
    return dealt.groupBy("group").applyInArrow(run, PIECES + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences."""
    pieces = written(cut(docs, tokenizer or tokenizer_path(), capacity), "pieces")
    return pack(pieces, capacity)


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
