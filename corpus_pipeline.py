"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a table that is written
before the next stage reads it. All but the last return the columns of
``docs``. Null and empty texts are rejected by the first stage; an empty table
passes through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import language_id, mixing, near_dedup, packing, secret_ledger
from ledgerspark.llm.steps import written

#: Documents that share this much of their shingles are near duplicates.
SIMILAR_PERCENT = 80


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, where there is such a column, brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a known language, with ``lang`` as their text has it; those without any letter go.

    Where no document has a language to learn from, all texts with a letter stay as they are.
    """
    prototypes = language_id.learn(docs.select("doc_id", "text", "lang"))
    if not prototypes:
        return docs.filter(F.regexp_like("text", F.lit(r"\p{L}")))
    # Whole rows travel as one column, so that no name in them can clash.
    found = language_id.identify(docs.select(F.struct(*docs.columns).alias("doc"), "text"), prototypes)
    known = found.filter(F.col("lang_pred") != language_id.UNKNOWN)
    return known.select(F.col("doc").withField("lang", F.col("lang_pred")).alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id."""
    kept = near_dedup.near_duplicates(docs, SIMILAR_PERCENT).filter("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id").dropDuplicates(["doc_id"]).select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return _counted(secret_ledger.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often, and as much of them, as the mix of sources takes."""
    return _counted(mixing.mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens with their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
