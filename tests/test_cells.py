"""Search in cells returns what the search of the whole index returns, and compares fewer rows."""

import glob

import numpy as np
from pyspark.sql import functions as F

from ledgerspark.operators.cells import build_cells, cell_topk
from ledgerspark.operators.knn import exact_topk


def rows_compared(spark, root):
    visits = spark.read.parquet(*glob.glob(f"{root}/searches/*/nearest"), *glob.glob(f"{root}/searches/*/further"))
    sizes = spark.read.parquet(f"{root}/cells").select("cell", "rows")
    return visits.select(F.explode("cells").alias("cell")).join(sizes, "cell").agg(F.sum("rows")).first()[0]


def tables(spark, groups):
    rng = np.random.default_rng(4)
    middle = rng.normal(size=(groups, 12))
    near = lambda i: (middle[i % groups] + 0.05 * rng.normal(size=12)).tolist()
    rows = [(f"c{i:04d}", "I", near(i)) for i in range(1500)]
    rows += [("again", "I", rows[0][2]), ("zero", "I", [0.0] * 12), ("short", "I", [1.0, 2.0]), ("none", "I", None)]
    questions = [(i, near(i)) for i in range(40)] + [(90, rows[0][2]), (91, [2.0, 1.0]), (92, [0.0] * 12), (93, None), (94, rng.normal(size=12).tolist())]
    return (spark.createDataFrame(questions, "question_id long, embedding array<float>"),
            spark.createDataFrame(rows, "chunk_id string, invoice_number string, embedding array<float>"))


def test_cells_give_the_exact_result_from_a_part_of_the_rows(spark, tmp_path):
    questions, index = tables(spark, groups=30)
    root = str(tmp_path / "cells")
    build_cells(index, root, cell_rows=15)
    want = sorted(map(tuple, exact_topk(questions, index).collect()))
    assert sorted(map(tuple, cell_topk(questions, root).collect())) == want
    assert rows_compared(spark, root) < 0.25 * 42 * 1501


def test_an_empty_index_gives_nothing(spark, tmp_path):
    questions, index = tables(spark, groups=2)
    build_cells(index.filter(F.lit(False)), str(tmp_path / "cells"))
    assert cell_topk(questions, str(tmp_path / "cells")).count() == 0
