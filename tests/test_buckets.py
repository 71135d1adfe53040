"""An index compacted in buckets: some invoices are read from their buckets alone. All rows are made up."""

from ledgerspark.plans import jobs
from ledgerspark.schemas import CHUNK_VECTORS
from ledgerspark.sources import store


def batch(spark, *rows):
    return spark.createDataFrame([(i, number, text, [1.0, 0.0], no, None) for i, number, text, no in rows], CHUNK_VECTORS)


def asked(spark, *numbers):
    return spark.createDataFrame([(n,) for n in numbers], "invoice_number string")


def found(df):
    return sorted((r.chunk_id, r.chunk_text) for r in df.collect())


def test_one_invoice_is_read_from_one_bucket_and_later_writes(spark, tmp_path):
    root = str(tmp_path)
    rows = [(f"{n}#{i}", f"N{n}", f"text {i}", 1) for n in range(80) for i in range(3)]
    jobs.apply_index_batches(spark, batch(spark, *rows, ("none", None, "no number", 1)), root)
    jobs.compact_index(spark, root, buckets=16)
    whole = jobs.read_index(spark, root)
    one = jobs.read_index(spark, root, asked(spark, "N7"))
    assert found(one) == [(f"7#{i}", f"text {i}") for i in range(3)] and whole.count() == 241
    assert len({f.split("/_bucket=")[1].split("/")[0] for f in whole.inputFiles()}) == 16
    read = store.read_added(spark, f"{root}/index", jobs.INDEX_ROWS, asked(spark, "N7"))
    assert read.count() < 241 / 4  # the scan leaves out the other buckets' files
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "_bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]

    # Chunks replaced, moved to another invoice and added since.
    jobs.apply_index_batches(spark, batch(spark, ("7#0", "N7", "new", 2), ("7#1", "N8", "moved", 2), ("x", "N7", "added", 2)), root)
    assert found(jobs.read_index(spark, root, asked(spark, "N7"))) == [("7#0", "new"), ("7#2", "text 2"), ("x", "added")]
    assert ("7#1", "moved") in found(jobs.read_index(spark, root, asked(spark, "N8", "N8", "unknown")))
    jobs.compact_index(spark, root, buckets=4)
    assert found(jobs.read_index(spark, root, asked(spark, "N7"))) == [("7#0", "new"), ("7#2", "text 2"), ("x", "added")]
    assert found(jobs.read_index(spark, root, asked(spark))) == []


def test_a_late_update_never_brings_back_a_chunk_that_moved(spark, tmp_path):
    root = str(tmp_path)
    jobs.apply_index_batches(spark, batch(spark, ("a", "A", "first", 1)), root)
    jobs.apply_index_batches(spark, batch(spark, ("a", "B", "moved", 1)), root)
    jobs.compact_index(spark, root)
    # An update that had read only the first write ends after the compaction.
    store.add(jobs._index_rows(batch(spark, ("a", "A", "late", 0)), built=True, as_of=1), f"{root}/index")
    assert found(jobs.read_index(spark, root, asked(spark, "A"))) == []
    assert found(jobs.read_index(spark, root, asked(spark, "B"))) == [("a", "moved")]


def test_search_in_buckets_equals_the_filtered_search(spark, sf001, odd):
    for folder in (sf001, odd):
        named = jobs.question_filter(spark, folder).filter("invoice_number IS NOT NULL")
        want = jobs.vector_topk_filtered(spark, folder).join(named, "question_id", "left_semi").collect()
        assert want and sorted(jobs.named_invoice_search(spark, folder).collect()) == sorted(want)
