"""Mix sources to target weights with an evenly spread, repeatable schedule.

Each source's documents are put in a shuffled order and cut into blocks of
equally many words. The mix is a row of slots, as many as there are blocks to
take. The slots' van der Corput points are ranked, and each source owns a run
of as many ranks as it has blocks. So every block has a slot, and every stretch
of the mix has the sources in nearly their target proportions. The n-th slot of
a source takes its n-th block; a source that is wanted more often than it has
words starts over. Only words in a block with a slot are taken.

A source's target is its weight's share of all words, but at most
``MAX_REPEATS`` times what it has; the excess goes to the others by weight.
Null texts and texts without words have size 0 and are never taken; a null
source is a source of its own; repeated rows count as rows of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.ordering import running_total
from ledgerspark.llm.steps import written

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
#: Cells of the row of ranks by which slots find their source.
CELLS = 4096


def sized(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """Rows of ``docs`` as (row, doc_id, source, size), written once; size counts the words of the text.

    ``row`` is a number that tells the rows apart, by default a new one.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return written(docs.select((F.monotonically_increasing_id() if row is None else row).alias("row"), "doc_id", "source", words.alias("size")),
                       "sizes")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target): weights go round by the code-point order of the sources, null last."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", F.col("source").isNull().alias("none"), F.lit(1).alias("one"))
    placed = running_total(sources, ["none", "source"], "one", "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    table = written(placed.select("source", "source_size", "place", weight.alias("weight"),
                                      (F.col("source_size") * max_repeats).cast("double").alias("most")),
                        "sources")
    total = float(table.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1.0
    while level > before:  # words per unit of weight; rises as sources reach their most and leave the rest to others
        full = F.col("most") <= F.lit(level) * F.col("weight")
        used, open_weight = table.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                                      F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        before, level = level, (total - used) / open_weight if open_weight else level
    return table.select("source", "source_size", "place", F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def point_rank(slot: Column, n: int) -> Column:
    """The rank of a slot's van der Corput point among those of the slots 0 .. n - 1.

    The points compare like the slots' binary digits read from the last one.
    So the smaller points are those of slots that agree with this one in the
    last k digits and have 0 where it has 1 in the next, for any k.
    """
    def smaller(k: Column) -> Column:
        half = F.call_function("shiftleft", F.lit(1).cast("long"), k)
        count = F.call_function("div", F.lit(n - 1) - slot % half, half * 2) + 1
        return F.when(slot.bitwiseAND(half) != 0, count).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(n.bit_length())), F.lit(0).cast("long"), lambda total, k: total + smaller(k))


def slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(place, block, slot): the slot of the mix in which each block of each source comes."""
    spark = targets.sparkSession
    shares = written(running_total(
        targets.select("place", F.ceil(F.round("target") / block_words).cast("long").alias("blocks")), ["place"], "blocks",
        "before"), "shares")
    n = int(shares.agg(F.sum("blocks")).first()[0] or 0)
    cell = lambda x: F.call_function("div", x * CELLS, F.lit(max(n, 1)))
    ranks = spark.range(n).select(F.col("id").alias("slot"), point_rank(F.col("id"), n).alias("rank")).withColumn("cell", cell(F.col("rank")))
    shares = shares.filter("blocks > 0").withColumn("end", F.col("before") + F.col("blocks"))
    spans = shares.select("place", "before", "end", F.explode(F.sequence(cell(F.col("before")), cell(F.col("end") - 1))).alias("cell"))
    owned = (ranks.join(spans, "cell").filter((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("end")))
             .select("place", "slot", F.lit(1).alias("one")))
    return running_total(owned, ["slot"], "one", "block", ["place"]).select("place", "block", "slot")


def mix(sizes: DataFrame, seed: int = 1, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix of the documents in ``sizes`` (see ``sized``), in pieces.

    A piece is a run of ``words`` words of a document from word ``first`` on,
    in ``slot`` of the mix, on the source's ``pass``-th way through. A
    document that isn't taken has one row without slot and with no words.
    """
    targets = written(source_targets(sizes), "targets")
    order = sizes.withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_id", "size"))
    placed = running_total(order, ["shuffled", "row"], "size", "at", ["source"])
    by_source = targets.withColumnRenamed("source", "_source")
    docs = placed.join(by_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "shuffled")
    wanted = F.round("target").cast("long")
    passes = F.when(F.col("size") > 0, F.filter(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)),
                                                lambda p: p * F.col("source_size") + F.col("at") < wanted))
    docs = docs.select("*", F.explode_outer(passes).alias("pass"))
    start = F.col("pass") * F.col("source_size") + F.col("at")
    docs = docs.withColumn("start", start).withColumn("end", F.least(start + F.col("size"), wanted))
    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))
    pieces = docs.select("*", F.explode_outer(blocks).alias("block"))
    first = F.greatest("start", F.col("block") * block_words)
    words = F.least("end", (F.col("block") + 1) * block_words) - first
    return (pieces.select("row", "doc_id", "source", "size", "source_size", "target", "place", "block", "pass",
                          (first - F.col("start")).alias("first"), words.cast("long").alias("words"))
            .join(slots(targets, block_words), ["place", "block"], "left").drop("place")
            .withColumn("words", F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0)))


def document_mix(spark, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes and in which slot it first comes, with its source's size and target."""
    pieces = mix(sized(spark.read.parquet(f"{tables_dir}/documents.parquet")))
    return (pieces.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
            .select("doc_id", "size", "source_size", "target", "taken", "first_slot"))


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word, white space as it is."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), n.cast("int")), "")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them, in the order of its slots: one row for each pass.

    A text is cut after the last word taken where a target ends within it. A
    document comes in the slot of its first block; a reader that takes the
    written files in order meets the sources in nearly their target proportions.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")
    taken = (mix(sized(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), F.col("row"))).filter("words > 0")
             .groupBy("row", "pass", "size").agg(F.sum("words").alias("words"), F.min("slot").alias("slot")))
    text = F.when(F.col("words") < F.col("size"), first_words(F.col("doc.text"), F.col("words"))).otherwise(F.col("doc.text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.join(taken, "row").repartitionByRange(parts, "slot", "row").sortWithinPartitions("slot", "row")
    return ordered.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
