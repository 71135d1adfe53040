"""Group documents whose word shingles are nearly the same.

Texts with equal shingle sets form a class, and only one of each class goes
on. One-permutation hashing gives each set a signature: the smallest hash in
every bin of the hash range, with empty bins filled from others by a fixed
random rule. Bands of the signature deal the sets into buckets, and each
bucket adds one candidate edge for each member, to its smallest document, so
candidates grow with the documents and not with their pairs.

The sets around such a centre are then compared in full. Two of them that are
alike are found even if neither is like the centre. Large stars are dealt into
blocks, each compared with the centre. Only documents not connected with it
then meet the other blocks, so a template with many variants costs about as much
as it has documents. No task gets more than two blocks at a time, and it gives
back a link for each document at most. The lower the threshold, the shorter
the bands: two sets at the threshold share no bucket with a probability of
about one in 80,000.

Null texts and texts without words have no shingles and are linked with
nothing. Rows that repeat a doc_id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.bit_filter import note, noted
from ledgerspark.llm.components import connected
from ledgerspark.llm.shingles import mix, shingle_sets
from ledgerspark.llm.steps import written
from ledgerspark.session import ship_package

SIMILAR_PERCENT = 85
#: Share of the pairs at the threshold that may meet in no bucket.
MISSED = 1 / 80_000
#: Signatures have about this many bins at most.
MOST_BINS = 150
#: Documents of a star that are compared at a time with each other or another such block.
BLOCK = 256
#: Rows that go to a task of comparisons together, about.
LOT = 600
#: Size of the filter that picks the documents whose sets are needed, in bits (8 MB).
FILTER_BITS = 1 << 26


def banding(percent: int) -> tuple[int, int]:
    """Number and length of the bands that find pairs with ``percent`` in common: the longest that ``MOST_BINS`` allows."""
    share = min(percent, 99) / 100  # equal sets need no bucket
    bands = lambda rows: ceil(log(MISSED) / log(1 - share**rows))
    rows = 1
    while bands(rows + 1) * (rows + 1) <= MOST_BINS:
        rows += 1
    return bands(rows), rows


def signatures(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """The bucket of each non-empty set in each band (int64)."""
    bins = bands * rows
    edges = (np.arange(bins, dtype=np.float64) * (2.0**64 / bins)).astype(np.uint64)
    factors = np.random.default_rng(3).integers(0, 2**62, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    found = np.zeros((len(sets), bins), dtype=np.uint64)
    full = np.zeros((len(sets), bins), dtype=bool)
    for i, s in enumerate(sets):
        at = np.searchsorted(s, edges)
        full[i] = np.append(at[1:], len(s)) > at
        found[i, full[i]] = s[at[full[i]]]
    source = np.where(full, np.arange(bins), -1)
    row, col = np.nonzero(~full)
    rng = np.random.default_rng(11)  # the same tries for every set
    for _ in range(40 * bins):
        if not len(row):
            break
        pick = rng.integers(0, bins, bins)[col]
        hit = full[row, pick]
        source[row[hit], col[hit]] = pick[hit]
        row, col = row[~hit], col[~hit]
    source[row, col] = full.argmax(axis=1)[row]
    filled = np.take_along_axis(found, source, axis=1).reshape(len(sets), bands, rows)
    return mix((mix(filled) * factors).sum(axis=2, dtype=np.uint64)).view(np.int64)


def _sign(docs: DataFrame, percent: int) -> DataFrame:
    """doc_id, n_shingles, two hashes that name the shingle set, and its buckets."""
    bands, rows = banding(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, buckets = [], [], []
            sets = shingle_sets(batch["text"])
            while True:
                part = [s for _, s in zip(range(1000), sets)]
                if not part:
                    break
                counts += map(len, part)
                names += [(int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)),
                           int(s.sum(dtype=np.uint64).view(np.int64))) for s in part]
                buckets.append(signatures(part, bands, rows) if any(map(len, part)) else np.zeros((len(part), bands), np.int64))
            a, b = zip(*names) if names else ((), ())
            flat = np.concatenate(buckets).ravel() if buckets else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, bands), pa.int32()), pa.array(flat))],
                ["doc_id", "n_shingles", "set_a", "set_b", "buckets"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>")


def _needed_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, shingles) for the documents in ``ids``, and a few others.

    The ids are noted in a bit filter of fixed size, so the texts are read in
    place instead of being shuffled for a join.
    """
    spark = docs.sparkSession
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    sent = spark.sparkContext.broadcast(note(ids, slot, FILTER_BITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.filter(pa.array(noted(sent.value, batch["slot"].to_numpy())))
            yield pa.RecordBatch.from_arrays(
                [wanted["doc_id"], pa.array([x.tobytes() for x in shingle_sets(wanted["text"])], pa.binary())], ["doc_id", "shingles"])

    return docs.select("doc_id", "text", slot.alias("slot")).mapInArrow(run, "doc_id long, shingles binary")


def alike(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets have at least ``percent`` of their union in common, as a square matrix."""
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    common = np.zeros((len(sets), len(sets)))
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    number = np.cumsum(times > 1) - 1
    shared = times[column] > 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        present = np.zeros((len(sets), width), dtype=np.float32)
        present[row[a:b], column[a:b] - start] = 1
        common += present @ present.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is alike, one for each document at most."""
    near = alike(sets, percent)
    open_ = np.ones(len(ids), dtype=bool)
    for i in range(len(ids)):
        if open_[i]:
            group = front = near[i] & open_
            while front.any():
                open_ &= ~front
                front = near[front].any(axis=0) & open_
                group = group | front
            open_[i] = False
            yield from ((int(ids[i]), int(ids[j])) for j in np.flatnonzero(group) if ids[j] != ids[i])


def _compared(docs: DataFrame, dealt: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what is alike within each group of ``dealt`` (doc_id, centre, i, j).

    A centre comes first in its group, so all that is connected with it there is linked to it.
    """
    star = F.xxhash64("centre", "i", "j")
    dealt = written(dealt.select("doc_id", star.alias("star_no"), (F.col("doc_id") != F.col("centre")).cast("int").alias("later")), "blocks")
    lots = max(1, dealt.count() // LOT)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("star_no", "ascending"), ("later", "ascending")])
        number, ids = table["star_no"].to_numpy(), table["doc_id"].to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["shingles"].combine_chunks()]
        found: list[tuple[int, int]] = []
        cuts = np.flatnonzero(np.diff(number)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
            found += _links(ids[a:b], sets[a:b], percent)
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (dealt.join(_needed_sets(docs, dealt.select("doc_id")), "doc_id")
            .withColumn("lot", F.pmod("star_no", F.lit(lots)))
            .groupBy("lot").applyInArrow(run, "a long, b long"))


def near_links(docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all texts with ``percent`` in common among the ``classes`` (doc_id, buckets)."""
    placed = classes.select("doc_id", F.explode("buckets").alias("bucket"))
    centres = (placed.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
               .filter("centre != last").select("bucket", "centre"))
    stars = written(placed.join(centres, "bucket").select("centre", "doc_id").distinct(), "stars")
    blocks = stars.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    place, is_centre = F.xxhash64("doc_id"), F.col("doc_id") == F.col("centre")

    # Every block of a star is compared within itself and with the centre.
    own = F.when(is_centre, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.pmod(place, F.col("blocks")).cast("int")))
    dealt = stars.join(blocks, "centre").select("doc_id", "centre", F.explode(own).alias("i"), F.lit(-1).alias("j"))
    links = written(_compared(docs, dealt, percent), "links_to_centres")

    # What is linked to the centre of a large star is connected already. Only the others must still meet all blocks.
    linked = links.select(F.col("a").alias("centre"), F.col("b").alias("doc_id"), F.lit(False).alias("open")).distinct()
    large = stars.join(blocks.filter("blocks > 1"), "centre").filter(~is_centre).select("centre", "doc_id")
    members = written(large.join(linked, ["centre", "doc_id"], "left").withColumn("open", F.coalesce("open", F.lit(True))), "members")
    parts = lambda which: F.ceil(F.count_if(which) / BLOCK).cast("int")
    counts = members.groupBy("centre").agg(parts(F.col("open")).alias("opened"), parts(~F.col("open")).alias("settled")).filter("opened > 0")
    if counts.isEmpty():
        return links
    own = F.when(F.col("open"), F.pmod(place, F.col("opened"))).otherwise(F.col("opened") + F.pmod(place, F.greatest("settled", F.lit(1))))
    met = F.col("opened") + F.when(F.col("open"), F.col("settled")).otherwise(0)
    pairs = members.join(counts, "centre").select("doc_id", "centre", own.cast("int").alias("own"), F.explode(F.sequence(F.lit(0), met - 1)).alias("other"))
    return links.union(_compared(docs, pairs.select("doc_id", "centre", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")), percent))


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id (the group's smallest doc_id) and kept.

    Two texts are linked if they share at least ``percent`` of their shingles.
    """
    spark = docs.sparkSession
    ship_package(spark)
    signed = written(_sign(docs, percent), "signatures")
    classes = written(signed.filter("n_shingles > 0").groupBy("set_a", "set_b")
                          .agg(F.min(F.struct("doc_id", "buckets")).alias("one")).select("set_a", "set_b", "one.*"),
                          "classes")
    roots = connected(near_links(docs, classes, percent))
    named = classes.select("set_a", "set_b", F.col("doc_id").alias("node")).join(roots, "node", "left").select(
        "set_a", "set_b", F.coalesce("root", "node").alias("component_id"))
    named = written(named, "components")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def document_near_duplicates(spark, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
