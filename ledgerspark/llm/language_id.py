"""Tell the language of whole texts by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of three letters in
a row is the product of theirs, each rotated by its place, and a text's vector
is the sum over all its letter triples. A language's prototype is the sum of
the unit vectors of known texts. A text gets the language whose prototype has
the largest cosine with it.

Anything but letters counts as a single gap between words. Texts that are
null or have no letter are ``und`` with score 0. Rows without a language are
not learned from; with nothing to learn from, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.shingles import text_blocks
from ledgerspark.session import ship_package

DIMENSIONS = 512
#: Letters share this many vectors by code point, so related alphabets don't collide.
SYMBOLS = 1023
#: About so many texts of each language are learned from, evenly spread over the table.
TRAINING_TEXTS = 2000
UNKNOWN = "und"
_UNIT = 10_000  # prototypes are sums of whole numbers, which don't depend on the order of adding
_ROWS = 4096

_letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS + 1, DIMENSIONS))
_placed = [np.roll(_letters, shift, axis=1) for shift in (2, 1, 0)]
_table: np.ndarray | None = None


def _symbols(points: np.ndarray) -> np.ndarray:
    """The letter vector's number for each code point, 0 for what is no letter; case doesn't count."""
    global _table
    if _table is None:
        _table = np.array([ord(c.lower()[0]) % SYMBOLS + 1 if c.isalpha() else 0 for c in map(chr, range(1 << 16))], np.int32)
    far = np.flatnonzero(points >= 1 << 16)
    out = _table[np.where(points < 1 << 16, points, 0)]
    if len(far):
        distinct, where = np.unique(points[far], return_inverse=True)
        out[far] = np.array([p % SYMBOLS + 1 if chr(p).isalpha() else 0 for p in distinct.tolist()], np.int32)[where]
    return out


def _triples(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter triples of a text, gaps between words included, and how often they come."""
    s = np.concatenate([[0], symbols, [0]])
    s = s[np.concatenate([[True], (s[1:] > 0) | (s[:-1] > 0)])]
    codes, counts = np.unique((s[:-2] << 20) | (s[1:-1] << 10) | s[2:], return_counts=True)
    return codes, counts.astype(np.float32)


def text_vectors(texts: pa.Array) -> Iterator[np.ndarray | None]:
    """The unit vector of each text, None without letters."""
    for data, offsets in text_blocks(texts):
        points = np.frombuffer(bytes(data).decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        symbols = _symbols(points)
        ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        per_text = [_triples(symbols[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        known = np.unique(np.concatenate([codes for codes, _ in per_text]))
        grams = (_placed[0][known >> 20] * _placed[1][(known >> 10) & 1023] * _placed[2][known & 1023]).astype(np.float32)
        for codes, counts in per_text:
            total = np.zeros(DIMENSIONS, np.float32)
            for i in range(0, len(codes), _ROWS):
                total += counts[i:i + _ROWS] @ grams[np.searchsorted(known, codes[i:i + _ROWS])]
            yield total / max(float(np.linalg.norm(total)), 1e-9) if len(codes) else None


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def learn(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """Prototypes by language from the columns doc_id, text and lang.

    Only as many numbers as there are languages times dimensions reach the driver.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))])
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("learn")), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, v in zip(batch["lang"].to_pylist(), text_vectors(batch["text"])):
                if v is not None:
                    sums[lang] = sums.get(lang, 0) + np.rint(v * _UNIT).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()),
                                          "v": pa.array(list(sums.values()), pa.list_(pa.int64()))})

    sums = labelled.filter(chosen).select("lang", "text").mapInArrow(run, "lang string, v array<long>")
    rows = sums.select("lang", F.posexplode("v")).groupBy("lang", "pos").agg(F.sum("col").alias("v")).collect()
    found: dict[str, np.ndarray] = {}
    for r in rows:
        found.setdefault(r["lang"], np.zeros(DIMENSIONS))[r["pos"]] = r["v"]
    return {k: (v / max(np.linalg.norm(v), 1e-9)).astype(np.float32) for k, v in sorted(found.items())}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with lang_pred and score, the cosine with that language's prototype (0 where it's negative)."""
    ship_package(docs.sparkSession)
    names = list(prototypes)
    matrix = np.stack([prototypes[k] for k in names]) if names else np.zeros((0, DIMENSIONS), np.float32)
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for v in text_vectors(batch["text"]):
                near = matrix @ v if v is not None and names else None
                best = int(np.argmax(near)) if near is not None else -1
                langs.append(names[best] if near is not None else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(near[best]))) if near is not None else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    prototypes = learn(docs.filter(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    found = identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), prototypes)
    return found.select("doc_id", "held_out", "lang_pred", "score")
