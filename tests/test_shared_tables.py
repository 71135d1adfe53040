"""Tables that several jobs and streams write to: nothing is lost, and later writes win. All rows are made up."""

import threading

from ledgerspark.operators import index
from ledgerspark.plans import jobs
from ledgerspark.schemas import CHUNK_VECTORS, INDEX_ROWS
from ledgerspark.sources import store

DOCS = "file_name string, text string"
NUMBERS = "stem string, invoice_number string"


class Embedder:
    """A stand-in embedder: the text's length and its first letter."""

    def __call__(self, texts):
        assert all("unchanged" not in t for t in texts), "an unchanged chunk was embedded again"
        return [[float(len(t)), float(ord(t[0]))] for t in texts]


def embedder():
    return Embedder()


def plain_embedder():
    return lambda texts: [[float(len(t)), 1.0] for t in texts]


def batch(spark, *rows):
    return spark.createDataFrame([(i, "N", text, [1.0, 0.0], no, None) for i, text, no in rows], CHUNK_VECTORS)


def texts(spark, root):
    return {r.chunk_id: r.chunk_text for r in jobs.read_index(spark, root).collect()}


def test_a_build_replaces_chunks_of_a_greater_batch(spark, tmp_path):
    root, numbers = str(tmp_path), spark.createDataFrame([("a", "A")], NUMBERS)
    jobs.apply_index_batches(spark, batch(spark, ("A#0", "old", 50), ("B#0", "other", 50)), root)
    jobs.add_build(spark, spark.createDataFrame([("a.txt", "new text")], DOCS), numbers, root, plain_embedder)
    assert texts(spark, root) == {"A#0": "new text", "B#0": "other"}


def test_writers_at_the_same_time_lose_nothing(spark, tmp_path):
    root = str(tmp_path / "t")
    jobs_ = [threading.Thread(target=lambda i=i: store.add(spark.range(i, i + 1), root)) for i in range(12)]
    [j.start() for j in jobs_]
    [j.join() for j in jobs_]
    got = store.read_added(spark, root, spark.range(1).schema).collect()
    assert sorted(r.id for r in got) == list(range(12)) and sorted(r.write_no for r in got) == list(range(1, 13))


def test_a_number_taken_but_not_filled_in_is_skipped_and_never_compacted_over(spark, tmp_path):
    root, schema = str(tmp_path / "t"), spark.range(1).schema
    store.add(spark.range(1), root)
    assert store._create(spark, f"{root}/log/{2:012d}", "")
    store.add(spark.range(2, 3), root)
    assert [w.number for w in store.writes(spark, root)] == [1, 2, 3]
    store.compact(spark, root, schema, lambda rows: rows)
    assert [w.until for w in store.writes(spark, root)] == [None, None, None, 1]
    assert sorted(r.id for r in store.read_added(spark, root, schema).collect()) == [0, 2]


def test_an_update_embeds_only_what_changed_and_removes_what_is_gone(spark, tmp_path):
    root, numbers = str(tmp_path), spark.createDataFrame([], NUMBERS)
    docs = lambda *rows: spark.createDataFrame(list(rows), DOCS)
    jobs.apply_index_batches(spark, batch(spark, ("batch#0", "from a batch", 7), ("c#0", "unchanged too", 7)), root)
    jobs.add_build(spark, docs(("a.txt", "unchanged"), ("b.txt", "before"), ("gone.txt", "gone")), numbers, root, plain_embedder)
    now = docs(("a.txt", "unchanged"), ("b.txt", "after"), ("c.txt", "unchanged too"), ("n.txt", "new"))
    got = {r.chunk_id: (r.chunk_text, r.change) for r in jobs.update_index(spark, now, numbers, root, embedder).collect()}
    assert got == {"a#0": ("unchanged", "unchanged"), "b#0": ("after", "changed"), "c#0": ("unchanged too", "unchanged"),
                   "n#0": ("new", "new"), "batch#0": ("from a batch", "kept")}
    want = {i: t for i, (t, _) in got.items()}
    assert texts(spark, root) == want
    again = jobs.update_index(spark, now, numbers, root, embedder)
    assert {r.change for r in again.collect()} == {"unchanged", "kept"} and texts(spark, root) == want
    store.compact(spark, f"{root}/index", INDEX_ROWS, index.settled_chunks)
    assert texts(spark, root) == want


def test_an_update_never_replaces_what_others_wrote_meanwhile(spark, tmp_path):
    root = str(tmp_path)
    jobs.apply_index_batches(spark, batch(spark, ("a", "read by the update", 1)), root)
    jobs.apply_index_batches(spark, batch(spark, ("a", "written meanwhile", 1)), root)
    removal = jobs._index_rows(batch(spark, ("a", "read by the update", 0)), built=True, removed="true", as_of=1)
    store.add(removal, f"{root}/index")
    assert texts(spark, root) == {"a": "written meanwhile"}
