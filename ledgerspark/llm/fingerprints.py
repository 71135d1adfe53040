"""Bottom-k fingerprints of documents: small, mergeable samples of their word shingles.

A fingerprint holds the ``k`` smallest hashes of a text's distinct runs of
``WIDTH`` words. Fingerprints of two texts, or of parts of one text, merge
into that of both together, and estimate how much texts have in common, how
much of one lies in the other, and how many distinct shingles a text has.

A text with fewer words than ``WIDTH`` has its whole word sequence as its one
shingle; null, empty and blank texts have an empty fingerprint. Two empty
fingerprints are alike (1.0), an empty and another one are not (0.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.llm.ordering import range_bounds, range_number

WIDTH = 5
K = 128
#: Hashes keep 48 bits: 12 hexadecimal digits each in a printed fingerprint.
HASH_BITS = 48
#: Text of a range of documents, and the number of ranges at most; larger ranges are sorted on disk where memory is short.
RANGE_BYTES = 8 << 20
MOST_RANGES = 8192


def _bind(value: Column, body) -> Column:
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, k: int = K, width: int = WIDTH) -> Column:
    """The ``k`` smallest distinct shingle hashes of ``text``, ascending (array of long)."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+", -1), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(h) - width + 1),
                           lambda i: F.xxhash64(*[F.get(h, i + j - 1) for j in range(width)]))
        return (F.when(F.size(h) >= width, runs).when(F.size(h) > 0, F.array(F.xxhash64(h)))
                .otherwise(F.array().cast("array<bigint>")))
    small = F.transform(_bind(hashes, shingles), lambda h: F.shiftrightunsigned(h, 64 - HASH_BITS))
    return F.slice(F.array_distinct(F.sort_array(small)), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of the union of what ``a`` and ``b`` were made from."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated size of the common shingles over that of all shingles (Jaccard), 0 to 1."""
    both = F.array_intersect(a, b)
    share = _bind(merge(a, b, k), lambda m: F.size(F.array_intersect(m, both)) / F.size(m))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(share)


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    spread = F.element_at(a, -1).cast("double") / float(2**HASH_BITS)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / spread)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def to_text(a: Column) -> Column:
    """A fingerprint as hexadecimal digits, 12 for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")), "")


def with_next(docs: DataFrame, columns: list[str], order: str = "doc_id") -> DataFrame:
    """Add ``next_<column>``: the values of the following row by ascending ``order``; the last row gets the first's.

    Rows are dealt into ranges of ``order`` whose bounds are values of the
    table, enough that a range has about ``RANGE_BYTES`` of text. The rows at a range's lower bound are also sent to the range before
    it, as the successors of its last row, so the texts are shuffled once.
    """
    least = docs.sparkSession.sparkContext.defaultParallelism
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in columns if docs.schema[c].dataType == T.StringType()), F.lit(0))
    first, total = docs.agg(F.min(order), F.sum(size.cast("long"))).first()
    parts = min(MOST_RANGES, max(least, (total or 0) // RANGE_BYTES))
    bounds = [b for b in range_bounds(docs.select(order), order, parts) if first is not None and b > first]
    home = range_number(F.col(order), bounds)
    last = len(bounds)
    guest = F.when(F.col(order) == F.lit(first), F.lit(last)).when(F.col(order).isin(bounds), home - 1)
    rank = F.when(F.col(order) == F.lit(first), 2).otherwise(1)
    places = F.array(F.struct(home.alias("range"), F.lit(0).alias("guest")), F.struct(guest.alias("range"), rank.alias("guest")))
    dealt = (docs.withColumn("_at", F.explode(F.filter(places, lambda p: p["range"].isNotNull())))
             .withColumn("_range", F.col("_at.range")).withColumn("_guest", F.col("_at.guest")).drop("_at")
             .repartitionById(parts, "_range"))
    following = Window.partitionBy("_range").orderBy("_guest", order, *[c for c in columns if c == "text"])
    return (dealt.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns])
            .filter(F.col("_guest") == 0).drop("_range", "_guest"))


def document_fingerprints(spark, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike the document finds that copy and its successor.

    The edited copy ends in the beginning of the next document instead of the document's own second half.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("sketch", sketch(F.col("text"))), ["text", "sketch"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    both = (pairs.select("doc_id", n.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
            .withColumn("edited_sketch", sketch(F.col("edited"))))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), to_text(F.col("sketch")).alias("fingerprint"),
        to_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
