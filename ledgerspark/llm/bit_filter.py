"""A filter of fixed size that notes hashed keys, to pick rows of a large table in place.

A key that was noted always passes; others pass with the share of bits that
are set. So a filter only spares work, and what passes must still be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.steps import short_lived_shuffles

#: Words of 64 bits that reach the driver in one row.
PAGE = 1 << 12


def note(keys: DataFrame, slot: Column, bits: int) -> np.ndarray:
    """Bits for the slots (0 to ``bits`` - 1) of all rows, as ``bits`` / 64 numbers."""
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("s") % 64).cast("int"))
    words = (keys.select(slot.alias("s")).groupBy(F.shiftright("s", 6).alias("word")).agg(F.bit_or(mark).alias("bits"))
             .withColumn("page", F.floor(F.col("word") / PAGE)))

    def page(table: pa.Table) -> pa.Table:
        out = np.zeros(PAGE, dtype=np.int64)
        out[table["word"].to_numpy() % PAGE] = table["bits"].to_numpy()
        return pa.table({"page": table["page"][:1], "content": pa.array([out.tobytes()], pa.binary())})

    out = np.zeros(max(1, bits // 64), dtype=np.int64)
    with short_lived_shuffles(keys.sparkSession):
        for row in words.groupBy("page").applyInArrow(page, "page long, content binary").collect():
            part = np.frombuffer(row["content"], np.int64)
            start = row["page"] * PAGE
            out[start:start + PAGE] = part[:len(out) - start]
    return out


def noted(filter_: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which of the slots are set."""
    return (filter_[slots >> 6] >> (slots & 63)) & 1 == 1
