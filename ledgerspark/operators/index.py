"""The chunk vector index: chunking, batch replay, audit and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import collapse_whitespace, strip
from ledgerspark.functions.vectors import squared_norm

INDEX_COLUMNS = ["chunk_id", "invoice_number", "chunk_text", "embedding", "batch_no", "indexed_at"]
CHUNK_SIZE = 500
CHUNK_STEP = 450


def refused_batches(batches: DataFrame) -> DataFrame:
    """batch_no of every batch in which some chunk_id occurs more than once."""
    return (batches.groupBy("batch_no", "chunk_id").agg(F.count(F.lit(1)).alias("n"))
            .filter("n > 1").select("batch_no").distinct())


def accepted_batches(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of batches that may be applied, and the numbers of the refused ones."""
    refused = refused_batches(batches)
    return batches.join(refused, "batch_no", "left_anti").select(*INDEX_COLUMNS), refused


def newest_chunks(rows: DataFrame) -> DataFrame:
    """The index that accepted batches leave: for every id, the row of the greatest batch holding it.

    That is what replaying the batches in order would leave, in one grouped
    ``max_by``. Rows applied twice change nothing.
    """
    return rows.groupBy("chunk_id").agg(F.max_by(F.struct(*INDEX_COLUMNS), "batch_no").alias("r")).select("r.*")


def settled_chunks(rows: DataFrame) -> DataFrame:
    """The last row of every id among the rows of a stored index (``INDEX_ROWS`` and write_no), removals included.

    Writes count in their order, whatever batch numbers they hold, and batches
    within a write by their number. A row that an update wrote counts as of the
    last write that the update had read, so what others wrote meanwhile stays.
    """
    order = F.struct(F.coalesce("as_of", "write_no"), F.col("as_of").isNotNull(), "batch_no", "write_no")
    return rows.groupBy("chunk_id").agg(F.max_by(F.struct(*rows.columns), order).alias("r")).select("r.*")


def index_changes(current: DataFrame, chunks: DataFrame) -> DataFrame:
    """What an update of the index to ``chunks`` does with each id: new, changed, unchanged, kept or removed.

    ``current`` holds the stored rows, ``chunks`` (chunk_id, invoice_number,
    chunk_text) all chunks of the current documents. Ids that an earlier build
    wrote and this one doesn't bring are removed; those that came otherwise are kept.
    """
    old = current.select("chunk_id", F.struct("invoice_number", "chunk_text", "embedding", "built").alias("old"))
    new = chunks.select("chunk_id", F.struct("invoice_number", "chunk_text").alias("new"))
    change = (F.when(F.col("old").isNull(), "new")
              .when(F.col("new").isNull(), F.when(F.col("old.built"), "removed").otherwise("kept"))
              .when(F.col("old.chunk_text").eqNullSafe(F.col("new.chunk_text")), "unchanged").otherwise("changed"))
    return old.join(new, "chunk_id", "full").select("chunk_id", "old", "new", change.alias("change"))


def vector_upsert(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay every batch from an empty index; also the refused batch numbers."""
    applied, refused = accepted_batches(batches)
    return newest_chunks(applied), refused


def index_batch_report(batches: DataFrame) -> DataFrame:
    """Per batch: rows, refused, and ids it added or replaced during the replay."""
    refused = refused_batches(batches).withColumn("refused", F.lit(True))
    sizes = batches.groupBy("batch_no").agg(F.count(F.lit(1)).alias("rows"))
    applied = batches.join(refused, "batch_no", "left_anti")
    first_seen = applied.groupBy("chunk_id").agg(F.min("batch_no").alias("batch_no"))
    added = first_seen.groupBy("batch_no").agg(F.count(F.lit(1)).alias("added"))
    report = sizes.join(refused, "batch_no", "left").join(added, "batch_no", "left")
    is_refused = F.coalesce(F.col("refused"), F.lit(False))
    add = F.when(is_refused, F.lit(0)).otherwise(F.coalesce(F.col("added"), F.lit(0)))
    return report.select("batch_no", "rows", is_refused.alias("refused"), add.cast("bigint").alias("added"),
                         F.when(is_refused, F.lit(0)).otherwise(F.col("rows") - add).cast("bigint").alias("replaced"))


def index_size(index: DataFrame, batches: DataFrame, refused: DataFrame) -> DataFrame:
    """Counts of what the current index holds and of applied and refused batches."""
    all_batches = batches.select(F.count_distinct("batch_no")).scalar()
    n_refused = refused.select(F.count(F.lit(1))).scalar()
    return index.agg(
        F.count(F.lit(1)).alias("chunks"), F.count_distinct("invoice_number").alias("invoices"),
        F.count_if(squared_norm(F.col("embedding")) == 0).alias("zero_vectors"),
        (all_batches - n_refused).alias("batches_applied"), n_refused.alias("batches_refused"))


def index_vector_check(rows: DataFrame) -> DataFrame:
    """Rows whose vector cannot be searched: 'zero' norm, 'non_finite' values, or the wrong 'length'."""
    lengths = rows.groupBy(F.size("embedding").alias("len")).agg(F.count(F.lit(1)).alias("n"))
    mode_len = lengths.select(F.max_by("len", F.struct("n", -F.col("len")))).scalar()
    sq = squared_norm(F.col("embedding"))
    non_finite = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    reason = (F.when(sq == 0, "zero").when(non_finite, "non_finite")
              .when(F.size("embedding") != mode_len, "length"))
    return (rows.select("chunk_id", "batch_no", "indexed_at", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def invoice_number_map(labels: DataFrame) -> DataFrame:
    """Labelled file stems (every '.pdf' removed) to invoice numbers, one per stem."""
    one = labels.dropDuplicates(["source_file"]).select(
        F.replace("source_file", F.lit(".pdf"), F.lit("")).alias("stem"), "invoice_number", "source_file")
    return one.groupBy("stem").agg(F.min_by("invoice_number", "source_file").alias("invoice_number"))


def chunk_text(text) -> F.Column:
    """Overlapping chunks of whitespace-collapsed text: 500 code points every 450, stripped, empty dropped.

    The collapsed text is bound once as a lambda variable: the slicing lambda
    reads it once per chunk, and Spark does not share a subexpression between
    lambda calls, so an inline expression would redo the collapse per chunk.
    """
    def chunks_of(t):
        n = F.ceil(F.length(t) / CHUNK_STEP).cast("int")
        starts = F.when(F.length(t) > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
        pieces = F.transform(starts, lambda i: strip(F.substring(t, i * CHUNK_STEP + 1, CHUNK_SIZE)))
        return F.filter(pieces, lambda c: c != "")

    return F.element_at(F.transform(F.array(collapse_whitespace(text)), chunks_of), 1)


def chunk_documents(docs: DataFrame, number_map: DataFrame) -> DataFrame:
    """Chunks of every current document, named ``<invoice_number>#<n>``."""
    stem = F.regexp_replace("file_name", r"\.[^.]*$", "")
    d = docs.select("file_name", stem.alias("stem"), chunk_text(F.col("text")).alias("chunks"))
    j = d.join(number_map, "stem", "left").withColumn("invoice_number", F.coalesce("invoice_number", "stem"))
    ex = j.select("file_name", "invoice_number", F.posexplode("chunks").alias("chunk_no", "chunk_text"))
    return ex.select("file_name", F.col("chunk_no").cast("int"),
                     F.concat_ws("#", "invoice_number", F.col("chunk_no").cast("string")).alias("chunk_id"),
                     "invoice_number", "chunk_text")
