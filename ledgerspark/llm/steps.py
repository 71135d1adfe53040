"""Steps of a job whose results are written and then read by the next step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.session import run_dir
from ledgerspark.sources.store import materialize

_TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove a query's shuffle files when it ends, for the queries run inside.

    For steps whose result is written or collected: nothing reads their
    shuffles again, and on large tables they would pile up on the disks.
    """
    before = spark.conf.get(_TIDY, "false")
    spark.conf.set(_TIDY, "true")
    try:
        yield
    finally:
        spark.conf.set(_TIDY, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the session's shared work folder, and read back."""
    with short_lived_shuffles(df.sparkSession):
        return materialize(df, run_dir(df.sparkSession, name))
