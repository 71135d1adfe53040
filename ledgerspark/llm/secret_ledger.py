"""Find credentials in document texts, scanning each distinct text once per rule version.

Every text is addressed by its SHA-256. A ledger table records which rules
have scanned which content and what they found, so a later run scans only
contents and rule versions that it hasn't met, however many documents or
versions of a document hold them. Findings are then joined back to every
document with that content.

Null texts count as empty; empty tables give empty results; further columns of
the documents are kept by ``redact`` and ignored by ``scan``.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.session import run_dir
from ledgerspark.sources.store import path_exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, the group that is the secret, and the secret's least length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(f"{self.kind}\n{self.pattern}\n{self.group}\n{self.least}".encode()).hexdigest()[:16]


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)

FINDING = "array<struct<start:int,rule:int,end:int,kind:string>>"
LEDGER = T.StructType([
    T.StructField("blob", T.StringType()),
    T.StructField("versions", T.ArrayType(T.StringType())),
    T.StructField("findings", T.ArrayType(T.StructType([
        T.StructField("version", T.StringType()), T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType())]))),
])


def blob_id(text: Column) -> Column:
    """Content address of a text (null: the empty text)."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _spans(text: Column, rule: Rule) -> Column:
    """Places of the rule's matches as (version, start, end) in code points.

    The text between matches and the matches themselves alternate, so their
    lengths, added up in one pass, give every match's place.
    """
    pattern, spans = F.lit(rule.pattern), "array<struct<version:string,start:int,end:int>>"
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    secret = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)

    def add(a: Column, m: Column) -> Column:
        start, end = a["at"] + m["b"], a["at"] + m["b"] + m["n"]
        span = F.struct(F.lit(rule.version).alias("version"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(m["s"] >= rule.least, F.concat(a["out"], F.array(span))).otherwise(a["out"]).alias("out"))

    placed = F.aggregate(F.arrays_zip(found.alias("n"), secret.alias("s"), between.alias("b")),
                         F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("out")), add, lambda a: a["out"])
    return F.when(text.rlike(rule.pattern), placed).otherwise(F.array().cast(spans))


def update_ledger(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan contents of ``docs`` that some rule hasn't met, add them to ``ledger`` and return the whole ledger.

    The ledger is a Parquet folder that grows by appended files. A row says
    which rule versions have scanned a content, and what they found.
    """
    spark = docs.sparkSession
    blobs = docs.select(blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    if path_exists(spark, ledger):
        seen = (spark.read.schema(LEDGER).parquet(ledger).select("blob", F.explode("versions").alias("v"))
                .groupBy("blob").agg(F.collect_set("v").alias("seen")))
        blobs = blobs.join(seen, "blob", "left")
    else:
        blobs = blobs.withColumn("seen", F.lit(None).cast("array<string>"))
    fresh = F.array_except(F.array(*[F.lit(r.version) for r in rules]), F.coalesce("seen", F.array().cast("array<string>")))
    todo = blobs.withColumn("versions", fresh).filter(F.size("versions") > 0)
    none = F.array().cast("array<struct<version:string,start:int,end:int>>")
    found = F.concat(*[F.when(F.array_contains("versions", r.version), _spans(F.col("text"), r)).otherwise(none)
                       for r in rules])
    todo.select("blob", "versions", found.alias("findings")).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger)


def _with_findings(docs: DataFrame, ledger: str | None, rules: tuple[Rule, ...]) -> DataFrame:
    """``docs`` with ``_findings``: the spans of the given rules, by start, then in the order of the rules."""
    table = update_ledger(docs, ledger or run_dir(docs.sparkSession, "secret-ledger"), rules)
    number = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.version), F.lit(i))])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    hits = (table.filter(F.size("findings") > 0).select("blob", F.explode("findings").alias("f"))
            .withColumn("rule", number[F.col("f.version")]).filter(F.col("rule").isNotNull())
            .groupBy(F.col("blob").alias("_blob"))
            .agg(F.array_sort(F.collect_set(F.struct(
                F.col("f.start").alias("start"), F.col("rule"), F.col("f.end").alias("end"),
                kinds[F.col("rule")].alias("kind")))).alias("_findings")))
    return (docs.withColumn("_blob", blob_id(F.col("text"))).join(hits, "_blob", "left").drop("_blob")
            .withColumn("_findings", F.coalesce("_findings", F.array().cast(FINDING))))


def scan(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``findings``, the secrets of its text.

    A finding has kind, start and end (code points, end exclusive). Without a
    ``ledger`` folder a new one serves this run alone.
    """
    narrow = docs.select("doc_id", "text")
    return _with_findings(narrow, ledger, rules).select("doc_id", F.col("_findings").alias("findings"))


def redact(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES,
           mark: str = "[secret]") -> DataFrame:
    """``docs`` with each found secret in ``text`` replaced by ``mark``; overlapping ones share a mark."""
    cut = F.aggregate(
        "_findings", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda a, f: F.when(f["end"] <= a["at"], a).when(f["start"] < a["at"], F.struct(a["out"].alias("out"), f["end"].alias("at")))
        .otherwise(F.struct(F.concat(a["out"], F.col("text").substr(a["at"] + 1, f["start"] - a["at"]), F.lit(mark)).alias("out"),
                            f["end"].alias("at"))),
        lambda a: F.concat(a["out"], F.col("text").substr(a["at"] + 1, F.length("text"))))
    return (_with_findings(docs, ledger, rules)
            .withColumn("text", F.when(F.size("_findings") > 0, cut).otherwise(F.col("text")))
            .select(*docs.columns))


def secret_findings(spark, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans as text, and a digest of the spans."""
    found = scan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    text = F.array_join(F.transform("findings", lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")
    return (found.withColumn("spans", text)
            .select("doc_id", count("assign"), count("access"), count("hex"),
                    F.sha2(F.col("spans"), 256).alias("base_sha256"), "spans"))
