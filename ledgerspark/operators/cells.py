"""Exact search that leaves out the parts of the index that can't hold a better chunk.

``build_cells`` gathers the chunks of an index in cells around centres and writes
them with each cell's radius. A question first searches its nearest cells.
By the triangle inequality no chunk of a cell is nearer than the centre's distance
less the radius, so cells whose best possible score is below the question's
k-th best are never read for it. Results equal ``knn.exact_topk``.

That saves work where texts resemble each other, as invoices from templates do.
Vectors that point anywhere leave wide cells, and nearly all are searched.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.vectors import searchable
from ledgerspark.operators.knn import keyed_candidates, rank_candidates
from ledgerspark.session import ship_package
from ledgerspark.sources.store import materialize

#: The rows that a cell holds on average, up to ``MAX_CELLS`` cells; beyond them cells grow, and large ones are split for the search.
CELL_ROWS = 5_000
MAX_CELLS = 16_384
#: Cell of the vectors whose length differs from the centres'. It is always searched.
OTHERS = -1
#: Scores are rounded to 4 decimals, so a bound this much below a score can still tie with it.
_ROUNDING = 0.5001e-4


@dataclass(frozen=True)
class Cells:
    """Centres (unit vectors, one per row) with the number, radius and row count of their cells."""

    number: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    rows: np.ndarray

    def distances(self, vector) -> np.ndarray | None:
        """Distances of a vector's direction from the centres; None for a vector of another length."""
        v = np.asarray(vector, dtype=np.float64)
        if not len(self.centre) or len(v) != self.centre.shape[1]:
            return None
        return np.sqrt(np.maximum(0.0, 2 - 2 * (self.centre @ (v / np.linalg.norm(v)))))


def build_cells(index: DataFrame, root: str, cell_rows: int = CELL_ROWS, max_cells: int = MAX_CELLS) -> None:
    """Write the searchable chunks of ``index`` with their cell to ``<root>/chunks``, and the cells to ``<root>/cells``.

    The centres are chunks chosen by a hash of their id; at most ``max_cells``
    of them pass through the driver.
    """
    ship_package(index.sparkSession)
    chunks = index.filter(searchable(F.col("embedding"))).select("chunk_id", "invoice_number", "embedding")
    usual = chunks.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    wanted = min(max_cells, math.ceil(usual["count"] / cell_rows)) if usual else 0
    picked = chunks.filter(F.size("embedding") == usual["length"]).orderBy(F.xxhash64("chunk_id"), "chunk_id").limit(wanted).collect() if usual else []
    centre = np.array([r.embedding for r in picked], dtype=np.float64)
    centre = centre / np.linalg.norm(centre, axis=1, keepdims=True) if picked else centre
    cells = Cells(np.arange(len(picked)), centre, np.zeros(len(picked)), np.zeros(len(picked)))

    def assign(frames):
        for df in frames:
            found = [cells.distances(v) for v in df["embedding"]]
            yield df.assign(cell=[OTHERS if d is None else int(d.argmin()) for d in found],
                            distance=[0.0 if d is None else float(d.min()) for d in found])

    assigned = chunks.mapInPandas(assign, "chunk_id string, invoice_number string, embedding array<float>, cell int, distance double")
    # Sorted by cell, so that a search for some cells skips most row groups of the files.
    written = materialize(assigned.repartitionByRange("cell", "chunk_id").sortWithinPartitions("cell"), f"{root}/chunks")
    centres = index.sparkSession.createDataFrame([(i, c.tolist()) for i, c in enumerate(centre)], "cell int, centre array<double>")
    sizes = written.groupBy("cell").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("rows"))
    materialize(sizes.join(centres, "cell", "left"), f"{root}/cells")


def read_cells(spark: SparkSession, root: str) -> Cells:
    """The written cells but ``OTHERS``, at most ``MAX_CELLS``."""
    rows = spark.read.parquet(f"{root}/cells").filter(F.col("cell") != OTHERS).orderBy("cell").collect()
    return Cells(*(np.array([r[c] for r in rows]) for c in ("cell", "centre", "radius", "rows")))


def nearest_cells(questions: DataFrame, cells: Cells, k: int) -> DataFrame:
    """For each question (question_id, q), the nearest cells that together hold ``k`` chunks: question_id, q, cells."""
    def choose(vector) -> list[int]:
        distance = cells.distances(vector)
        if distance is None:
            return []
        order = np.argsort(distance, kind="stable")
        return cells.number[order[:np.searchsorted(np.cumsum(cells.rows[order]), k) + 1]].tolist()

    def run(frames):
        for df in frames:
            yield df.assign(cells=[choose(v) for v in df["q"]])

    return questions.select("question_id", "q").mapInPandas(run, "question_id long, q array<float>, cells array<int>")


def further_cells(searched: DataFrame, cells: Cells) -> DataFrame:
    """The other cells that may hold a chunk scoring ``least`` or more: question_id, q, cells.

    ``searched``: the rows of ``nearest_cells`` with ``least``, the k-th best
    score found in them, or null where they gave fewer than k chunks.
    """
    def choose(vector, done, least) -> list[int]:
        distance = cells.distances(vector)
        if distance is None:
            return [OTHERS]
        best = 1 - np.maximum(0.0, distance - cells.radius) ** 2 / 4
        open_cells = cells.number if pd.isna(least) else cells.number[best + _ROUNDING >= least]
        return [OTHERS, *np.setdiff1d(open_cells, done).tolist()]

    def run(frames):
        for df in frames:
            yield df[["question_id", "q"]].assign(cells=[choose(*row) for row in zip(df["q"], df["cells"], df["least"])])

    return searched.select("question_id", "q", "cells", "least").mapInPandas(run, "question_id long, q array<float>, cells array<int>")


def cell_topk(questions: DataFrame, root: str, k: int = 4) -> DataFrame:
    """The exact top-k of ``questions`` (question_id, embedding) in the cells written at ``root``; columns as in ``knn.exact_topk``.

    The cells that each question searched are written to ``<root>/searches``, in a folder per search and pass.
    """
    spark = questions.sparkSession
    ship_package(spark)
    cells, work = read_cells(spark, root), f"{root}/searches/{uuid.uuid4().hex}"
    chunks = spark.read.parquet(f"{root}/chunks")

    def search(visits: DataFrame) -> DataFrame:
        return rank_candidates(keyed_candidates(visits.select("question_id", "q", F.explode("cells").alias("cell")), chunks, "cell", k), k)

    usable = questions.filter(searchable(F.col("embedding"))).select("question_id", F.col("embedding").alias("q"))
    nearest = materialize(nearest_cells(usable, cells, k), f"{work}/nearest")
    first = materialize(search(nearest), f"{work}/first")
    least = first.filter(F.col("rank") == k).select("question_id", F.col("score").alias("least"))
    further = materialize(further_cells(nearest.join(least, "question_id", "left"), cells), f"{work}/further")
    return rank_candidates(first.unionByName(search(further)).drop("rank"), k)
