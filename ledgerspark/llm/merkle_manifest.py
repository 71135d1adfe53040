"""A content-addressed manifest of a corpus that proves what each document was.

Each row is a leaf, named by the SHA-256 of its columns. Within a language the
leaves are ordered by doc_id, and every eight neighbours become one node named
by the hash of their names, level upon level until one is left: the language's
subroot. The subroots, ordered by language, become the root in the same way.
The manifest keeps one record for each node, from its digest to its children's.

A proof is what a reader needs beside a document to compute the root again:
the digests next to it on every level. Requests for proofs descend from the
root. A leaf's number in its language, in base eight, says which child to take
at each step; the others are collected, and the path is turned round at the
end. Requests that take the same way go together, so a record is read once
however many leaves lie below it.

Null values and a null language count as values of their own. Repeated rows are
leaves of their own, beside each other. An empty table has no nodes and no
proofs. Texts are hashed whole where they are read, and only digests travel,
so very long texts and further columns don't matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.ordering import running_total
from ledgerspark.llm.steps import written

FAN_OUT = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_NO_PATH = "array<struct<left:string,right:string>>"


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(columns: list[Column]) -> Column:
    """The name of a row: each value as its byte count, a colon and itself, or a hyphen if null."""
    def part(c: Column) -> Column:
        value = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return sha256(F.concat(*map(part, columns)))


@dataclass(frozen=True)
class Tree:
    """Trees over numbered leaves, one for each value of ``tree``.

    ``nodes`` has (level, digest, children), ``roots`` (tree, digest, height),
    where a tree of a single leaf has height 0 and that leaf as its root.
    """

    nodes: DataFrame
    roots: DataFrame
    height: int


def build(leaves: DataFrame, name: str) -> Tree:
    """Trees over ``leaves`` (tree, rank from 0, digest), level by level, each level written once."""
    level, height = leaves.select("tree", "rank", "digest"), 0
    nodes = leaves.sparkSession.createDataFrame([], "level int, digest string, children array<string>")
    roots = leaves.sparkSession.createDataFrame([], "tree string, digest string, height int")
    last = leaves.agg(F.max("rank")).first()[0] or 0
    while last > 0:
        children = F.transform(F.sort_array(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"])
        above = level.groupBy("tree", F.floor(F.col("rank") / FAN_OUT).alias("rank")).agg(children.alias("children"))
        above = written(above.withColumn("digest", sha256(F.array_join("children", ""))), f"{name}-{height + 1}")
        alone = (F.col("rank") == 0) & (F.size("children") == 1)  # the only node of its level is the root
        roots = roots.unionAll(above.filter(alone).select("tree", F.col("children")[0], F.lit(height)))
        # A last run of one node has a parent too, but a root has none.
        above = above.filter(~alone)
        height, last = height + 1, last // FAN_OUT
        nodes = nodes.unionAll(above.select(F.lit(height), "digest", "children"))
        level = above.select("tree", "rank", "digest")
    return Tree(nodes, written(roots.unionAll(level.select("tree", "digest", F.lit(height))), f"{name}-roots"), height)


def descend(tree: Tree, starts: DataFrame, requests: DataFrame, name: str) -> DataFrame:
    """Follow ``requests`` (tree, rank, asked) from the roots of ``starts`` (tree, path) to their leaves.

    Returns (tree, start, digest, path, asked): the digests of the tree's root
    and of the leaf, and the steps between them from the top down, behind
    those that ``path`` had. A step has the joined digests left and right of
    the child taken.
    """
    digit, above = (F.col("rank") % FAN_OUT).cast("int"), F.floor(F.col("rank") / FAN_OUT).alias("rank")
    # What is asked for below each node: the requests themselves below the lowest ones, further up only the digits.
    below = written(requests.groupBy("tree", above).agg(F.collect_list(F.struct(digit.alias("digit"), "asked")).alias("below")),
                    f"{name}-asked")
    wanted = {1: below}
    for level in range(2, tree.height + 1):
        wanted[level] = wanted[level - 1].groupBy("tree", above).agg(F.collect_set(F.struct(digit.alias("digit"))).alias("below"))
    entries = starts.join(tree.roots, "tree").withColumn("start", F.col("digest"))
    reached = entries.filter("height = 0").withColumn("rank", F.lit(0).cast("long")).join(requests, ["tree", "rank"]).select("tree", "start", "digest", "path", "asked")
    here = None
    for level in range(tree.height, 0, -1):
        entering = entries.filter(F.col("height") == level).select("tree", "start", F.lit(0).cast("long").alias("rank"), "digest", "path")
        here = entering if here is None else here.unionByName(entering)
        records = tree.nodes.filter(F.col("level") == level).select("digest", "children").dropDuplicates(["digest"])
        taken = (here.join(wanted[level], ["tree", "rank"]).join(records, "digest")
                 .select("tree", "start", "rank", "path", "children", F.explode("below").alias("one")))
        d = F.col("one.digit")
        beside = F.struct(F.array_join(F.slice("children", F.lit(1), d), "").alias("left"),
                          F.array_join(F.slice("children", d + 2, F.lit(FAN_OUT)), "").alias("right"))
        child = [F.element_at("children", d + 1).alias("digest"), F.concat("path", F.array(beside)).alias("path")]
        if level > 1:
            here = written(taken.select("tree", "start", (F.col("rank") * FAN_OUT + d).alias("rank"), *child), f"{name}-at-{level - 1}")
        else:
            reached = reached.unionByName(taken.select("tree", "start", *child, "one.asked"))
    return reached


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and a path from the bottom up lead to."""
    return F.aggregate(path, leaf, lambda below, step: sha256(F.concat(step["left"], below, step["right"])))


def corpus_proofs(docs: DataFrame) -> DataFrame:
    """Build the manifest of ``docs`` and prove documents against it.

    ``docs`` has ``COLUMNS`` and, as ``held``, the digest of what a reader
    holds of the row, which is checked against the manifest. Returns doc_id, leaf,
    subroot, root, the path from the bottom up, and folded_root: where the
    reader's digest leads with that path.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))  # a null language comes first
    rows = docs.select(tree.alias("tree"), "doc_id", row_digest([F.col(c) for c in COLUMNS]).alias("digest"), "held", F.lit(1).alias("one"))
    leaves = written(running_total(rows, ["doc_id", "digest"], "one", "rank", ["tree"]).drop("one"), "leaves")
    by_language = build(leaves, "language")
    subroots = by_language.roots.select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest", F.lit(1).alias("one"))
    subroots = written(running_total(subroots, ["language"], "one", "rank").drop("one"), "subroots")
    whole = build(subroots, "corpus")
    root = (whole.roots.first() or {"digest": None})["digest"]
    top = docs.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast(_NO_PATH).alias("path"))
    languages = descend(whole, top, subroots.select("tree", "rank", F.col("language").alias("asked")), "corpus")
    starts = written(languages.select(F.col("asked").alias("tree"), "path"), "starts")
    found = descend(by_language, starts, leaves.select("tree", "rank", F.struct("doc_id", "held").alias("asked")), "language")
    return found.select("asked.doc_id", F.col("digest").alias("leaf"), F.col("start").alias("subroot"), F.lit(root).alias("root"),
                        F.reverse("path").alias("path"), "asked.held").withColumn("folded_root", folded(F.col("held"), F.col("path")))


def document_manifest(spark, tables_dir: str) -> DataFrame:
    """Prove every document against the manifest of all, after the capital letters of every third one's text were lost."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    lost = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    held = row_digest([F.when(lost, small).otherwise(F.col(c)) if c == "text" else F.col(c) for c in COLUMNS])
    beside = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return corpus_proofs(docs.select(*COLUMNS, held.alias("held"))).select(
        "doc_id", "leaf", "subroot", "root", sha256(beside).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
