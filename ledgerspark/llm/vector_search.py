"""Find the vectors with the largest inner product, through a few random projections.

One more coordinate makes all vectors equally long, so the largest inner
product is the smallest distance. A kd-tree over the vectors' projections on
``PROJECTED`` random directions, fitted on at most ``TREE_SAMPLE`` of them,
deals all vectors into leaves. The squared length of a projected difference is
the true one times a chi-square variable. So a query first compares itself in
full with the leaf that it falls into. Its k-th best there then tells which
other leaves it may leave out: those whose projected distance is so large that
a vector nearer than the k-th best would lie that far only with probability
1 - ``SURE``. Inside a leaf, the leaves of a finer tree are left out likewise.

How much that spares depends on the vectors. Where neighbours are much nearer
than other vectors, a query meets few leaves; where they are hardly nearer, no
test of this kind can rule out much, and a query meets most of them.

Vectors that are null, zero, empty or not finite, and those of another length
than most, take no part. Of equal vectors, those with the smallest ids are
found first. Rows that repeat a vec_id are candidates of their own, but an id is
asked for once, with the smallest of its vectors. Further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.steps import written
from ledgerspark.session import ship_package

PROJECTED = 8
SURE = 0.95
#: Vectors that the tree is fitted on, at most; all vectors are dealt into its leaves.
TREE_SAMPLE = 65536
#: The tree has at most two to this power leaves.
MAX_DEPTH = 12
#: Vectors and queries that meet in a task. Larger leaves are dealt into several blocks.
BLOCK_ROWS = 4096
BLOCK_QUERIES = 8192
FINE_LEAF = 256
#: Queries that a task scores at once.
AT_ONCE = 512
FOUND = "query_id long, vec_id long, score double"


def chi_square_quantile(p: float, freedom: int) -> float:
    """The value that a chi-square variable of an even degree of freedom stays below with probability ``p``."""
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
    low, high = 0.0, 10.0 * freedom + 100
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if below(mid) < p else (low, mid)
    return high


def project(vectors: np.ndarray, longest: float | None = None) -> np.ndarray:
    """Projections of queries, or of vectors that a further coordinate makes ``longest`` long."""
    directions = np.random.default_rng(5).standard_normal((vectors.shape[1] + 1, PROJECTED))
    points = vectors @ directions[:-1]
    if longest is not None:
        points += np.sqrt(np.maximum(0.0, longest**2 - (vectors**2).sum(axis=1)))[:, None] * directions[-1]
    return points


@dataclass(frozen=True)
class Tree:
    """A kd-tree of equal depth: for each inner node, level by level, the side it halves and where."""

    sides: np.ndarray
    cuts: np.ndarray
    depth: int

    @staticmethod
    def fit(points: np.ndarray, depth: int) -> Tree:
        """Halve the widest side of every node, ``depth`` times."""
        nodes, sides, cuts = [points], [], []
        for _ in range(depth):
            below = []
            for own in nodes:
                side = int(np.argmax(np.ptp(own, axis=0))) if len(own) else 0
                cut = float(np.median(own[:, side])) if len(own) else 0.0
                sides.append(side)
                cuts.append(cut)
                right = own[:, side] > cut
                below += [own[~right], own[right]]
            nodes = below
        return Tree(np.array(sides, dtype=np.int64), np.array(cuts), depth)

    def leaf(self, points: np.ndarray) -> np.ndarray:
        """The number of the leaf that each point falls into."""
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.sides[node]] > self.cuts[node])
        return node - (2**self.depth - 1)


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances of points from boxes, one column for each box."""
    away = np.zeros((len(points), len(low)))
    for d in range(PROJECTED):
        x = points[:, d:d + 1]
        away += np.maximum(0, np.maximum(low[:, d] - x, x - high[:, d])) ** 2
    return away


def may_hold_better(queries: np.ndarray, kth: np.ndarray, low: np.ndarray, high: np.ndarray, longest: float) -> np.ndarray:
    """Whether a box of projected vectors may hold a larger inner product than ``kth``, for each query and box."""
    distance = (queries**2).sum(axis=1) + longest**2 - 2 * kth
    return box_distances(project(queries), low, high) <= (chi_square_quantile(SURE, PROJECTED) * distance)[:, None]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _lists(points: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(points.ravel()), PROJECTED).cast(pa.list_(pa.float64()))


def search_block(table: pa.Table, asked: pa.Table, k: int, longest: float) -> pa.Table:
    """The best ``k`` of a block's rows for each of its queries, without those worse than the query's ``kth``."""
    if not len(table) or not len(asked):
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    ids, vectors = table["vec_id"].to_numpy(), _matrix(table["vector"])
    points = project(vectors, longest)
    tree = Tree.fit(points, max(0, math.ceil(math.log2(len(ids) / FINE_LEAF))))
    leaf = tree.leaf(points)
    order = np.argsort(leaf, kind="stable")
    ids, vectors, points = ids[order], vectors[order], points[order]
    begins = np.flatnonzero(np.diff(leaf[order], prepend=-1))
    ends = np.append(begins[1:], len(ids))
    low, high = np.minimum.reduceat(points, begins), np.maximum.reduceat(points, begins)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start in range(0, len(asked), AT_ONCE):
        part = asked.slice(start, AT_ONCE)
        names, queries, kth = part["query_id"].to_numpy(), _matrix(part["vector"]), part["kth"].to_numpy()
        near = may_hold_better(queries, kth, low, high, longest)
        scores = np.full((len(names), len(ids)), -np.inf)
        for j, (a, b) in enumerate(zip(begins, ends)):
            here = np.flatnonzero(near[:, j])
            if len(here):
                scores[here, a:b] = queries[here] @ vectors[a:b].T
        scores[names[:, None] == ids] = -np.inf
        # Products of matrices round differently from the final scores, so ties stay in until those are known.
        slack = 1e-12 * longest * np.sqrt((queries**2).sum(axis=1))
        least = kth - slack
        many = np.flatnonzero((scores >= least[:, None]).sum(axis=1) > k)
        if len(many):
            least[many] = np.partition(scores[many], len(ids) - k, axis=1)[:, len(ids) - k] - slack[many]
        good = (scores >= least[:, None]) & (scores > -np.inf)
        for i in np.flatnonzero(good.any(axis=1)):
            rows = np.flatnonzero(good[i])
            score = (vectors[rows] * queries[i]).sum(axis=1)
            best = np.lexsort((ids[rows], -score))[:k]
            found.append((np.full(len(best), names[i]), ids[rows[best]], score[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def _meet(data: DataFrame, asked: DataFrame, blocks: list[int], k: int, longest: float) -> DataFrame:
    """Let ``asked`` (query_id, vector, kth, leaves) meet the rows of their leaves; ``blocks`` counts each leaf's blocks.

    A leaf's rows are repeated only as often as the number of its queries needs.
    """
    count = [0] * len(blocks)
    for r in asked.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect():  # a row for each leaf
        count[r[0]] = -(-r[1] // BLOCK_QUERIES)

    def of_leaf(values: list[int]) -> Column:
        return F.get(F.lit(values), F.col("leaf"))

    every = lambda values: F.explode(F.sequence(F.lit(0), of_leaf(values) - 1))
    one_of = lambda values, key: F.pmod(F.xxhash64(key), of_leaf(values)).cast("int")
    left = (data.filter(of_leaf(count) > 0).withColumn("block", one_of(blocks, "row")).withColumn("way", every(count))
            .select("vec_id", "vector", "leaf", "block", "way").groupBy("leaf", "block", "way"))
    right = (asked.select("query_id", "vector", "kth", F.explode("leaves").alias("leaf"))
             .withColumn("way", one_of(count, "query_id")).withColumn("block", every(blocks)).groupBy("leaf", "block", "way"))

    return left.cogroup(right).applyInArrow(lambda a, b: search_block(a, b, k, longest), FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest ``vectors`` for each of ``queries`` but the query's own id.

    Both have vec_id and embedding. Only the projections of the tree's sample
    and one row for each of its leaves come to the driver, both of bounded size.
    """
    ship_package(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        v = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).filter("vec_id is not null")
        number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
        return v.filter((F.size("vector") > 0) & F.forall("vector", number) & F.exists("vector", lambda x: x != 0))

    data = usable(vectors)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    n, longest, width = data.agg(F.count(F.lit(1)), F.max(length), F.mode(F.size("vector"), True)).first()
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    data, asked = [x.filter(F.size("vector") == width) for x in (data, usable(queries))]
    asked = asked.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))

    sample = data.orderBy(F.xxhash64("vec_id", "vector")).limit(TREE_SAMPLE).select("vector") if n > TREE_SAMPLE else data.select("vector")
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(n / BLOCK_ROWS))))
    points = lambda batches: (pa.RecordBatch.from_arrays([_lists(project(_matrix(b["vector"]), longest))], ["point"])
                              for b in batches if len(b))
    tree = Tree.fit(_matrix(sample.mapInArrow(points, "point array<double>").toArrow()["point"]), depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in filter(len, batches):
            points = project(_matrix(b["vector"]), longest)
            yield pa.RecordBatch.from_arrays([b["vec_id"], b["vector"], _lists(points), pa.array(tree.leaf(points).astype(np.int32))],
                                             ["vec_id", "vector", "point", "leaf"])

    data = written(data.mapInArrow(deal, "vec_id long, vector array<double>, point array<double>, leaf int")
                   .withColumn("row", F.monotonically_increasing_id()), "vectors_by_leaf")
    sides = [F.get("point", F.lit(d)) for d in range(PROJECTED)]
    leaves = data.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.array(*[F.min(s) for s in sides]).alias("low"),
                                      F.array(*[F.max(s) for s in sides]).alias("high")).orderBy("leaf").collect()
    blocks = [0] * 2**depth
    for r in leaves:
        blocks[r["leaf"]] = -(-r["n"] // BLOCK_ROWS)
    numbers = np.array([r["leaf"] for r in leaves], dtype=np.int32)
    low, high = np.array([r["low"] for r in leaves]), np.array([r["high"] for r in leaves])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The leaf nearest to a query without ``kth``; the others that may hold better vectors for one with it."""
        for b in filter(len, batches):
            queries, kth = _matrix(b["vector"]), b["kth"].to_numpy(zero_copy_only=False)
            home = box_distances(project(queries), low, high).argmin(axis=1)
            first = np.arange(len(numbers)) == home[:, None]
            wanted = first if b["first"][0].as_py() else ~first & may_hold_better(queries, kth, low, high, longest)
            lists = pa.array([numbers[w] for w in wanted], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([b["query_id"], b["vector"], b["kth"], lists], ["query_id", "vector", "kth", "leaves"])

    def with_leaves(q: DataFrame, first: bool) -> DataFrame:
        chosen = q.select("query_id", "vector", "kth", F.lit(first).alias("first")).mapInArrow(
            choose, "query_id long, vector array<double>, kth double, leaves array<int>")
        return written(chosen, "queries_by_leaf")

    unknown = F.lit(float("-inf"))
    home = with_leaves(asked.withColumn("kth", unknown), True)
    near = written(_best(_meet(data, home, blocks, k, longest), k), "nearest_in_leaf")
    kth = near.filter(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
    others = with_leaves(home.drop("kth").join(kth, "query_id", "left").withColumn("kth", F.coalesce("kth", unknown)), False)
    return _best(near.drop("rank").unionByName(_meet(data, others, blocks, k, longest)), k)


def nearest_embeddings(spark, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings for every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return search(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
