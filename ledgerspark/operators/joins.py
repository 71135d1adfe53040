"""Joins whose broadcast side is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left", max_rows: int = 1_000_000) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    The small side is counted first; only when it holds at most ``max_rows``
    rows is it broadcast. Otherwise the join is left to the planner (shuffle
    join, or an adaptive broadcast when runtime statistics allow it).
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
