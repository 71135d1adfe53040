"""Write a corpus as Arrow files of equally long token sequences, and read documents back from them.

The documents' ids, each document followed by an end token, form one stream in
ascending order of doc_id, cut into files by ranges of doc_id. A file holds
record batches of equally many sequences, with two columns of fixed-size
lists: ``input_ids``, and ``mask``, which is false behind the last token of
the file. So sequence i lies in row i % BATCH of batch i // BATCH and can be
used in place from a memory-mapped file. A second, small Arrow file tells where
in the stream each document lies.

A file is written under a name of its own and then renamed, so a repeated task
replaces it by the same content. Null texts are empty: an end token alone.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.steps import written
from ledgerspark.llm.tokens import encoder, tokenizer_path
from ledgerspark.session import run_dir, ship_package

LENGTH = 2048
BATCH = 256
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def sequence_schema(length: int, ids: pa.DataType) -> pa.Schema:
    return pa.schema([("input_ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])


class _SequenceFile:
    """Collects ids and writes a record batch for every ``BATCH`` sequences."""

    def __init__(self, sink, length: int, ids: pa.DataType):
        self.schema, self.length, self.ids = sequence_schema(length, ids), length, ids
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.ids.to_pandas_dtype()))
        self.n_waiting += len(ids)
        size = self.length * BATCH
        if self.n_waiting >= size:
            joined = np.concatenate(self.waiting)
            whole = len(joined) - len(joined) % size
            for i in range(0, whole, size):
                self._write(joined[i:i + size], size)
            self.waiting, self.n_waiting = [joined[whole:]], len(joined) - whole

    def _write(self, ids: np.ndarray, used: int) -> None:
        mask = pa.array(np.arange(len(ids)) < used)
        self.writer.write_batch(pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(ids, self.ids), self.length),
            pa.FixedSizeListArray.from_arrays(mask, self.length)], schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            rest = np.concatenate(self.waiting)
            self._write(np.pad(rest, (0, -len(rest) % self.length)), len(rest))
        self.writer.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Write ``docs`` into ``folder``, which all executors share, and return one row per file: part, n_tokens.

    ``folder`` is a path or a URI of a file system that Arrow can write.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        ids = pa.uint16() if encode.tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part, own = TaskContext.get().partitionId(), uuid.uuid4().hex
        names = [f"{root}/{kind}-{part:06d}.arrow" for kind in ("sequences", "documents")]
        at = 0
        with store.open_output_stream(f"{names[0]}.{own}") as a, store.open_output_stream(f"{names[1]}.{own}") as b:
            sequences, index = _SequenceFile(a, length, ids), pa.ipc.new_file(b, DOCUMENTS)
            for batch in batches:
                sizes = []
                for x in encode.encode(batch.column(1)):
                    sequences.add(x)
                    sizes.append(len(x))
                starts = at + np.cumsum([0, *sizes])
                index.write_batch(pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()), pa.array(starts[:-1]), pa.array(sizes, pa.int64())], schema=DOCUMENTS))
                at = int(starts[-1])
            sequences.close()
            index.close()
        for name in names:
            store.move(f"{name}.{own}", name)
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "n_tokens": pa.array([at], pa.int64())})

    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    return written(ordered.mapInArrow(run, "part int, n_tokens long"), "token-files")


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """Documents from the files: doc_id, start in the whole stream, n_tokens and the ids' CRC-32."""
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row for each file
    placed = files.select("part", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for part, offset in ((p, o) for b in batches for p, o in zip(b["part"].to_pylist(), b["before"].to_pylist())):
            with store.open_input_file(f"{root}/sequences-{part:06d}.arrow") as a, \
                    store.open_input_file(f"{root}/documents-{part:06d}.arrow") as b:
                sequences, index = pa.ipc.open_file(a), pa.ipc.open_file(b)
                ids, first, following = np.empty(0, np.uint16), 0, 0
                for k in range(index.num_record_batches):
                    docs, sums = index.get_batch(k), []
                    for start, n in zip(docs["start"].to_pylist(), docs["n_tokens"].to_pylist()):
                        more = []
                        while first + len(ids) + sum(map(len, more)) < start + n:
                            batch = sequences.get_batch(following)
                            more.append(batch["input_ids"].flatten().to_numpy())
                            following += 1
                        if more:
                            ids, first = np.concatenate([ids[start - first:], *more]), start
                        sums.append(zlib.crc32(ids[start - first:start - first + n].astype("<u4").tobytes()))
                    yield pa.RecordBatch.from_arrays(
                        [docs["doc_id"], pa.array(docs["start"].to_numpy() + offset), docs["n_tokens"], pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = placed.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_as_token_files(spark, tables_dir: str) -> DataFrame:
    """Write all documents as token files and return what the files hold of each document."""
    folder = f"{run_dir(spark, 'tokens')}/files"
    files = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, tokenizer_path())
    return read_documents(files, folder)
