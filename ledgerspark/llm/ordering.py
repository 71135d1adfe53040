"""Cumulative sums and neighbours over a whole table, without a task that holds it all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from ledgerspark.llm.steps import written



def running_total(df: DataFrame, order: list[str], value: str, name: str, keys: list[str] | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in ``order``, within ``keys``.

    The rows are range-partitioned by keys and order and written with their
    partition number, so that both uses below see one partitioning. Totals
    per partition (one row for each partition and key) give each partition
    its offset; inside a partition a window adds the rest. A key that holds
    most of the rows is spread over many partitions like any other range.
    Meant for narrow tables: give it identifiers and sizes, not texts.
    """
    keys = keys or []
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    ranged = written(df.repartitionByRange(parts, *[F.col(c) for c in [*keys, *order]])
                         .withColumn("_part", F.spark_partition_id()), "ordered")
    sums = ranged.groupBy(*keys, "_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    offsets = offsets.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_part").alias("_p"), "_offset")
    local = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("_part") == F.col("_p")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    inside = ranged.withColumn("_before", F.coalesce(F.sum(value).over(local), F.lit(0)))
    return (inside.join(offsets, same)
            .withColumn(name, F.col("_before") + F.col("_offset"))
            .drop("_part", "_p", "_before", "_offset", *[f"_{k}" for k in keys]))


def range_bounds(df: DataFrame, col: str, n: int) -> list:
    """At most ``n`` - 1 ascending values of ``col`` that cut its rows into ranges of about equal count."""
    found = df.agg(F.percentile_approx(col, [i / n for i in range(1, n)], 100 * n)).first()[0] if n > 1 else None
    return sorted(set(found or []))


def range_number(col: Column, bounds: list) -> Column:
    """The number of ``bounds`` at or below ``col``, found in two steps of about the root of their number."""
    if not bounds:
        return F.lit(0)
    step = max(1, int(len(bounds) ** 0.5))
    coarse = F.size(F.filter(F.lit(bounds[step - 1::step]), lambda b: b <= col)) * step
    return F.transform(F.array(coarse), lambda c: c + F.size(
        F.filter(F.slice(F.lit(bounds), c + 1, F.lit(step)), lambda b: b <= col)))[0]
