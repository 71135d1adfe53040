"""Document operators on hand-made rows."""

from ledgerspark.operators import documents


def test_label_sheet_takes_the_first_distinct_names_across_partitions(spark):
    names = ["10.pdf"] * 500 + [f"{i}.pdf" for i in range(1, 60)] + ["2.pdf"] * 30 + ["Ä.pdf", "a.pdf", " 9.pdf"]
    docs = spark.createDataFrame([(n,) for n in names], "file_name string").repartition(7)
    sheet = documents.label_template(docs)
    got = [r.source_file for r in sheet.collect()]
    assert got == sorted(set(names), key=lambda s: s.encode("utf-8"))[:20]
    assert all(r.invoice_number == "" and r.line_items == "" for r in sheet.collect())
    few = documents.label_template(spark.createDataFrame([("b.pdf",), ("a.pdf",), ("a.pdf",)], "file_name string"))
    assert [r.source_file for r in few.collect()] == ["a.pdf", "b.pdf"]
