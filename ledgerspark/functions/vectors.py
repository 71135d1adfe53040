"""Vector column functions on ARRAY<FLOAT>, computed in DOUBLE."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_norm(v: Column) -> Column:
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def searchable(v: Column) -> Column:
    """True when the vector has a finite, non-zero norm."""
    n = squared_norm(v)
    return n.isNotNull() & ~F.isnan(n) & (n > 0) & (n < F.lit(float("inf")))


def cosine_score(a: Column, b: Column) -> Column:
    """(1 + cosine) / 2 of two vectors of one length and non-zero norm."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    dot = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return (1 + dot / F.sqrt(squared_norm(a) * squared_norm(b))) / 2


def one_byte_codes(v: Column) -> Column:
    """ARRAY<TINYINT> pointing nearly the same way as ``v``: its values scaled so that the largest is 127.

    The scale is bound once as a lambda variable, as Spark would compute it anew per value.
    """
    peak = F.array_max(F.transform(v, lambda x: F.abs(x.cast("double"))))
    scaled = F.array(F.struct(v.alias("v"), (127 / F.greatest(peak, F.lit(1e-60))).alias("by")))
    return F.transform(scaled, lambda s: F.transform(s["v"], lambda x: F.round(x * s["by"]).cast("tinyint")))[0]
