"""Remove passages of ``LENGTH`` bytes or more that the corpus has already had.

Positions are sorted into buckets by the ``PREFIX`` bytes that start there,
and buckets are refined by the bucket numbers of later positions, as in suffix
sorting by bucket pointers: two strings of ``LENGTH`` bytes are equal when the
buckets at their start and at ``PREFIX`` bytes further on are. Bucket numbers
are 64-bit hashes, so all texts can be numbered at once.

Only buckets with several members can matter, and not every position needs
one. Of the prefixes in a string, the one with the smallest number leads it, so
equal strings have equal leaders. Successive strings with one leader form a
run. Three passes over the texts, with a filter of fixed size between them,
narrow the work down:

1. count the leaders; those that come once lead nothing that repeats;
2. of the other runs, a later one of equal bytes repeats as a whole;
3. only where runs share a leader but not their bytes, compare string by string.

Each batch settles what repeats within it, so a very common passage costs one
row per batch. Bytes of removed passages still count as earlier occurrences.
Null texts are empty. Rows that repeat a doc_id are taken for one document. Rows
without a doc_id have no place in the order: they stay whole and make nothing a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.bit_filter import note, noted
from ledgerspark.llm.shingles import BASE, BYTE, mix, powers, text_blocks
from ledgerspark.llm.steps import written
from ledgerspark.session import ship_package

LENGTH = 100
PREFIX = LENGTH // 2
LEADERS = LENGTH - PREFIX + 1
FILTER_BITS = 1 << 27
_MASK = np.uint64(FILTER_BITS - 1)


def _extreme(x: np.ndarray, width: int, of) -> np.ndarray:
    """Minimum or maximum of every ``width`` successive values, by doubling."""
    n, out = 1, x
    while 2 * n <= width:
        out, n = of(out[:-n], out[n:]), 2 * n
    return of(out[:len(out) - (width - n)], out[width - n:]) if n < width else out


class _Runs:
    """Runs of successive strings with one leader, in a block of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        n = len(data)
        shift = powers(pow(BASE, -1, 1 << 64), n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE[data] * powers(BASE, n), dtype=np.uint64)])
        self.bucket = mix((sums[PREFIX:] - sums[:-PREFIX]) * shift[:n - PREFIX + 1])
        leader = _extreme(self.bucket, LEADERS, np.minimum)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        inside = text[:n - LENGTH + 1] == text[LENGTH - 1:]
        starts = inside.copy()
        starts[1:] &= (leader[1:] != leader[:-1]) | ~inside[:-1] | (text[1:len(inside)] != text[:len(inside) - 1])
        self.first = np.flatnonzero(starts)
        ends = np.flatnonzero(inside & np.concatenate([starts[1:] | ~inside[1:], [True]]))
        self.size = ends - self.first + 1
        self.text = text[self.first]
        self.start = self.first - offsets[self.text]
        self.leader = leader[self.first]
        self.content = mix((sums[ends + LENGTH] - sums[self.first]) * shift[self.first]) ^ self.size.astype(np.uint64)
        # Strings of one run can only be equal if its leader comes twice within a string.
        leads = np.flatnonzero(_extreme(np.pad(leader, LEADERS - 1), LEADERS, np.maximum) == self.bucket)
        twice = (np.diff(leads) < LEADERS) & (self.bucket[leads[1:]] == self.bucket[leads[:-1]])
        at = np.searchsorted(self.first, np.minimum(leads[:-1][twice], n - LENGTH), side="right") - 1
        self.periodic = np.zeros(len(self.first), dtype=bool)
        self.periodic[at[at >= 0]] = True

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Refined bucket of every string of the chosen runs, and the run it belongs to."""
        run = np.repeat(chosen, self.size[chosen])
        ends = np.cumsum(self.size[chosen])
        at = np.arange(len(run)) - np.repeat(ends - self.size[chosen], self.size[chosen]) + self.first[run]
        return mix(self.bucket[at] * np.uint64(3) + mix(self.bucket[at + PREFIX])), at


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, _Runs]]:
    done = 0
    ids = batch["doc_id"].to_numpy()
    for data, offsets in text_blocks(batch["text"]):
        own = ids[done:done + len(offsets) - 1]
        done += len(own)
        if len(data) >= LENGTH:
            runs = _Runs(data, offsets)
            if len(runs.first):
                yield own, runs


def _place_slot(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    return (mix(doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start.astype(np.uint64)) & _MASK).astype(np.int64)


def _earliest(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by keys and place, and which rows in that order repeat the key of an earlier place."""
    order = np.lexsort((start, doc, *keys))
    same = np.ones(max(0, len(order) - 1), dtype=bool)
    for k in keys:
        same &= k[order[1:]] == k[order[:-1]]
    later = np.concatenate([np.zeros(min(1, len(order)), bool), same])
    group = np.flatnonzero(~later)
    first = order[np.repeat(group, np.diff(np.append(group, len(order))))] if len(order) else order
    return order, later & ((doc[order] != doc[first]) | (start[order] != start[first]))


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for k, v in columns.items()})


def _repeated_leaders(docs: DataFrame) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, runs in _blocks(batch):
                leader, times = np.unique(np.concatenate([runs.leader, runs.leader[runs.periodic]]), return_counts=True)
                yield _table(leader=leader, many=times > 1)

    found = docs.mapInArrow(run, "leader long, many boolean").groupBy("leader").agg(
        F.count(F.lit(1)).alias("n"), F.max("many").alias("many")).filter("n > 1 or many")
    return note(found, F.col("leader").bitwiseAND(F.lit(FILTER_BITS - 1)), FILTER_BITS)


def _shared_runs(docs: DataFrame, leaders: np.ndarray) -> DataFrame:
    """Runs whose leader repeats; ``later`` ones repeat an earlier run of their batch."""
    sent = docs.sparkSession.sparkContext.broadcast(leaders)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, r in _blocks(batch):
                i = np.flatnonzero(noted(sent.value, (r.leader & _MASK).astype(np.int64)))
                order, later = _earliest([r.content[i], r.leader[i]], own[r.text[i]], r.start[i])
                i = i[order]
                yield _table(leader=r.leader[i], content=r.content[i], doc_id=own[r.text[i]], start=r.start[i],
                             size=r.size[i], periodic=r.periodic[i], later=later)

    return docs.mapInArrow(run, "leader long, content long, doc_id long, start long, size long, periodic boolean, later boolean")


def _open_strings(docs: DataFrame, places: np.ndarray) -> DataFrame:
    """Strings of the runs at ``places``; ``later`` ones, joined where they adjoin, repeat a string of their batch."""
    sent = docs.sparkSession.sparkContext.broadcast(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, r in _blocks(batch):
                chosen = np.flatnonzero(noted(sent.value, _place_slot(own[r.text], r.start)))
                string, at = r.strings(chosen)
                of = np.repeat(chosen, r.size[chosen])
                doc, start = own[r.text[of]], r.start[of] + at - r.first[of]
                order, later = _earliest([string], doc, start)
                once = order[~later]
                yield _table(string=string[once], doc_id=doc[once], start=start[once], size=np.ones(len(once), np.int64),
                             later=np.zeros(len(once), bool))
                again = np.sort(order[later])
                heads = np.flatnonzero(np.diff(at[again], prepend=-2) != 1)
                sizes = np.diff(np.append(heads, len(again)))
                heads = again[heads]
                yield _table(string=string[heads], doc_id=doc[heads], start=start[heads], size=sizes, later=np.ones(len(heads), bool))

    return docs.mapInArrow(run, "string long, doc_id long, start long, size long, later boolean")


def repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, start, size): ``size`` successive strings of ``LENGTH`` bytes, from byte ``start``, that came earlier."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    runs = written(_shared_runs(texts, _repeated_leaders(texts)), "runs")
    place = F.struct("doc_id", "start")
    firsts = written(runs.filter("not later").groupBy("leader", "content").agg(
        F.min(place).alias("first"), F.max("periodic").alias("periodic"), F.count(F.lit(1)).alias("n")), "firsts")
    several = firsts.groupBy("leader").agg(F.count(F.lit(1)).alias("contents"), F.max("periodic").alias("any_periodic"))
    several = several.filter("contents > 1 or any_periodic").select("leader")
    open_places = firsts.join(several, "leader").select("first.doc_id", "first.start")

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield _table(slot=_place_slot(b["doc_id"].to_numpy(), b["start"].to_numpy()))

    places = note(open_places.mapInArrow(slots, "slot long"), F.col("slot"), FILTER_BITS)
    # Strings known to be later ones get a place to go that is not their string's.
    key = F.when(F.col("later"), F.xxhash64("doc_id", "start")).otherwise(F.col("string"))
    first = F.min(place).over(Window.partitionBy("key"))
    strings = (_open_strings(texts, places).select(key.alias("key"), "doc_id", "start", F.when(F.col("later"), -F.col("size"))
                                                   .otherwise(F.col("size")).alias("size")).withColumn("first", first))
    repeated = strings.filter((F.col("size") < 0) | (F.col("first") != place)).withColumn("size", F.abs("size"))
    copies = runs.filter("not later").join(firsts.filter("n > 1").select("leader", "content", "first"), ["leader", "content"])
    parts = [runs.filter("later"), copies.filter(F.col("first") != place), repeated]
    found = parts[0].select("doc_id", "start", "size")
    for p in parts[1:]:
        found = found.union(p.select("doc_id", "start", "size"))
    return found


def remove_repeated(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes of each text."""
    ship_package(docs.sparkSession)
    spans = written(repeated_strings(docs.filter("doc_id IS NOT NULL")).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes")), "spans")
    joined = docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (x for data, offsets in text_blocks(batch["text"]) for x in np.split(data, offsets[1:-1]))
            rows = []
            for text, starts, sizes in zip(texts, batch["starts"], batch["sizes"]):
                if not starts.is_valid:
                    rows.append((len(text), 0, 0, text.tobytes()))
                    continue
                a, n = starts.values.to_numpy(), sizes.values.to_numpy()
                depth = np.bincount(a, minlength=len(text) + 1) - np.bincount(a + n + LENGTH - 1, minlength=len(text) + 1)
                gone = np.cumsum(depth[:-1]) > 0
                rows.append((len(text), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)),
                             text[~gone].tobytes()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """How much of each document earlier passages repeat, and a digest of what is left."""
    left = remove_repeated(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
