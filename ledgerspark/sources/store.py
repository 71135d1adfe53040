"""Parquet tables that several jobs and streams can write to at the same time.

A table of additions keeps what each write brought. A write first puts its rows
into a data folder of its own, then takes the next number in the table's log by
creating that log entry, which only one writer can do; who comes second takes
the number after it. So no write replaces or hides another one, a failed write
leaves nothing that readers see, and all readers agree on the order of writes.
They see it as ``write_no`` and settle the current row per key by it.

A micro-batch of a stream is logged under the stream's name and its own number,
and counts once however often it is replayed.

Compacted rows can lie in buckets of a key, such as an index's invoice number.
Who asks for some keys then reads their buckets and what was written since.

``materialize`` writes a single result that the same job reads on.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_NO = T.StructField("write_no", T.LongType())
BUCKET = T.StructField("_bucket", T.IntegerType())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and continue from the written files.

    Reading back cuts the lineage: later steps start from the written files,
    not from a recomputation, and survive the loss of executors.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------- tables of additions

@dataclass(frozen=True)
class Write:
    """An entry of a table's log: the data folder, who wrote it, and for compacted rows the last write they stand for.

    ``key`` is the column whose ``buckets`` compacted rows lie in, if any.
    """

    number: int
    data: str
    writer: str | None = None
    batch: int | None = None
    until: int | None = None
    key: str | None = None
    buckets: int | None = None


def _create(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` holding ``text``, unless there is one already.

    Needs a file system on which only one of several writers can create a
    file, such as HDFS; local files are created by the operating system's own call.
    """
    fs, jpath = _fs(spark, path)
    if fs.getUri().getScheme() == "file":
        local = jpath.toUri().getPath()
        os.makedirs(os.path.dirname(local), exist_ok=True)
        try:
            with open(local, "x", encoding="utf-8") as f:
                f.write(text)
        except FileExistsError:
            return False
        return True
    try:
        out = fs.create(jpath, False)
    except Py4JJavaError:
        if fs.exists(jpath):
            return False
        raise
    try:
        out.write(text.encode("utf-8"))
    finally:
        out.close()
    return True


def _read(fs, jpath) -> str:
    stream = fs.open(jpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def writes(spark: SparkSession, root: str) -> list[Write]:
    """The table's log in order. A number taken but not filled in yet has no data folder ('').

    Of a micro-batch logged twice, the first entry counts.
    """
    fs, jpath = _fs(spark, f"{root}/log")
    if not fs.exists(jpath):
        return []
    found, seen = [], set()
    for path in sorted((s.getPath() for s in fs.listStatus(jpath)), key=lambda p: p.getName()):
        if not path.getName().isdigit():
            continue
        text = _read(fs, path)
        entry = Write(int(path.getName()), **(json.loads(text) if text.endswith("}") else {"data": ""}))
        if entry.writer is None or (entry.writer, entry.batch) not in seen:
            found.append(entry)
            seen.add((entry.writer, entry.batch))
    return found


def _log(spark: SparkSession, root: str, **entry) -> int:
    """Append an entry to the log and return its number."""
    text = json.dumps({k: v for k, v in entry.items() if v is not None})
    number = max((w.number for w in writes(spark, root)), default=0) + 1
    while not _create(spark, f"{root}/log/{number:012d}", text):
        number += 1
    return number


def is_added(spark: SparkSession, root: str, writer: str, batch: int) -> bool:
    """Whether the stream ``writer`` has added its micro-batch ``batch`` to the table."""
    return any((w.writer, w.batch) == (writer, batch) for w in writes(spark, root))


def add(df: DataFrame, root: str, writer: str | None = None, batch: int | None = None) -> DataFrame:
    """Add the rows of ``df`` to the table at ``root`` as one write, and return them as written."""
    data = uuid.uuid4().hex
    rows = materialize(df, f"{root}/data/{data}")
    _log(df.sparkSession, root, data=data, writer=writer, batch=batch)
    return rows


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_added(spark: SparkSession, root: str, schema: T.StructType, keys: DataFrame | None = None,
               counts_as: str = "write_no") -> DataFrame:
    """All rows added to the table, with the number of their write as ``write_no``; none if nothing was added.

    Reading starts from the last compacted rows and takes all writes that they don't stand for.

    With ``keys``, one column of the key that compacted rows lie in buckets of,
    buckets without any of them are left out. The rest still holds other keys,
    so settle the rows first and pick the keys then. ``counts_as`` is the number
    of the write that a row is settled as. Where a later write brought rows that
    count as older than the compaction, the row that replaces them may lie in any bucket, and all are read.
    """
    log = [w for w in writes(spark, root) if w.data]
    base = max((w for w in log if w.until is not None), key=lambda w: (w.until, w.number), default=None)
    live = [w for w in log if w.until is None and (base is None or w.number > base.until)]
    full = T.StructType([*schema.fields, WRITE_NO])
    rows = spark.createDataFrame([], full)
    if live:
        # One row for each write since the last compaction.
        numbers = spark.createDataFrame([(w.data, w.number) for w in live], "_data string, _number long")
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        rows = (spark.read.schema(schema).parquet(*[f"{root}/data/{w.data}" for w in live])
                .withColumn("_data", folder).join(F.broadcast(numbers), "_data")
                .select(*schema.fieldNames(), F.col("_number").alias("write_no")))
    if base is None:
        return rows
    settled = spark.read.schema(full if base.key is None else T.StructType([*full.fields, BUCKET])).parquet(f"{root}/data/{base.data}")
    if keys is not None and keys.columns == [base.key] and rows.filter(F.expr(counts_as) < base.until).isEmpty():
        wanted = keys.select(_bucket(base.key, base.buckets).alias("b")).distinct().collect()  # at most one row a bucket
        settled = settled.filter(F.col(BUCKET.name).isin([r.b for r in wanted]))
    settled = settled.select(*schema.fieldNames(), "write_no")
    return settled.unionByName(rows) if live else settled


def compact(spark: SparkSession, root: str, schema: T.StructType, settle: Callable[[DataFrame], DataFrame],
            key: str | None = None, buckets: int = 256) -> None:
    """Let later reads start from the settled rows of all writes so far, in ``buckets`` of ``key`` if one is given.

    ``settle`` keeps some of the rows, with their ``write_no``. Writes that are
    added meanwhile stay as they are, and so do numbers that a writer has taken but not filled in yet.
    """
    log = writes(spark, root)
    open_number = min((w.number for w in log if not w.data), default=None)
    done = [w.number for w in log if w.until is None and w.data and (open_number is None or w.number < open_number)]
    if not done or any(w.until == done[-1] for w in log):
        return
    settled = settle(read_added(spark, root, schema).filter(F.col("write_no") <= done[-1]))
    data = uuid.uuid4().hex
    settled = settled.select(*schema.fieldNames(), "write_no")
    if key is None:
        materialize(settled, f"{root}/data/{data}")
        _log(spark, root, data=data, until=done[-1])
        return
    # The hint lets Spark write a very large bucket in several tasks, and many small ones in one.
    dealt = spark.sql(f"SELECT /*+ REBALANCE({BUCKET.name}) */ * FROM {{rows}}", rows=settled.withColumn(BUCKET.name, _bucket(key, buckets)))
    dealt.sortWithinPartitions(BUCKET.name, key).write.partitionBy(BUCKET.name).parquet(f"{root}/data/{data}")
    _log(spark, root, data=data, until=done[-1], key=key, buckets=buckets)
