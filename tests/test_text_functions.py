import datetime as dt

from pyspark.sql import functions as F

from ledgerspark.functions.dates import iso_date, normalise_date, parse_date
from ledgerspark.functions.text import collapse_whitespace, has_text, strip, title_case


def one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_removes_unicode_white_space(spark):
    values = ["  a b  ", "  x　", "\t\r\n", None, "inner kept"]
    assert one_col(spark, values, strip) == ["a b", "x", "", None, "inner kept"]


def test_has_text(spark):
    assert one_col(spark, ["x", " ", "", None, " "], has_text) == [True, False, False, False, False]


def test_title_case_restarts_after_every_non_letter(spark):
    values = ["o'neil-llc 3com", "  ACME  corp. ", "", None, "   ", "ΔΕΛΤΑ ΥΠΗΡΕΣΊΕΣ", "élan vital", "x2y"]
    expected = ["O'Neil-Llc 3Com", "Acme  Corp.", "", "", "", "Δελτα Υπηρεσίες", "Élan Vital", "X2Y"]
    assert one_col(spark, values, title_case) == expected


def test_collapse_whitespace(spark):
    assert one_col(spark, [" a \n\t b  c "], collapse_whitespace) == ["a b c"]


def test_dates_in_all_accepted_formats(spark):
    values = ["27 July 2025", "27 jul 2025", "2025-07-27", "07/27/2025", "7/4/2025", "  2025-7-4 ", "27  July\t2025",
              "27 JULY 2025"]
    assert one_col(spark, values, normalise_date) == [
        "2025-07-27", "2025-07-27", "2025-07-27", "2025-07-27", "2025-07-04", "2025-07-04", "2025-07-27", "2025-07-27"]


def test_unparsed_dates_keep_their_stripped_text(spark):
    values = ["31 February 2025", "TBD", " 27.07.2025 ", "Jul 27, 2025", "", None, "27 July 20255", "   "]
    assert one_col(spark, values, normalise_date) == [
        "31 February 2025", "TBD", "27.07.2025", "Jul 27, 2025", "", "", "27 July 20255", ""]
    assert one_col(spark, values, lambda c: parse_date(c).isNotNull()) == [False] * 8


def test_iso_date_requires_the_exact_shape(spark):
    values = ["2025-07-27", "2025-7-27", "2025-02-30", " 2025-07-27", None]
    assert one_col(spark, values, iso_date) == [dt.date(2025, 7, 27), None, None, None, None]


def test_title_case_of_a_letter_whose_lower_case_is_two_characters(spark):
    from ledgerspark.functions.text import title_case

    df = spark.createDataFrame([("İSTANBUL LTD",), ("o'neil-llc 3com",), ("straße ÉTÉ",)], "v string")
    assert [r[0] for r in df.select(title_case("v")).collect()] == ["İstanbul Ltd", "O'Neil-Llc 3Com", "Straße Été"]
