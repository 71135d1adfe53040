"""Invoice date normalisation to ISO ``yyyy-MM-dd``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.functions.text import col_of, strip

# Accepted date formats in the order they are tried, each with the shape the
# text must have for it: day month-name year, day abbreviated-month year,
# year-month-day, month/day/year; the evaluation also accepts day.month.year.
DATE_FORMATS = [
    ("d MMMM yyyy", r"^\d{1,2} \p{L}+ \d{4}$"),
    ("d MMM yyyy", r"^\d{1,2} \p{L}+ \d{4}$"),
    ("yyyy-M-d", r"^\d{4}-\d{1,2}-\d{1,2}$"),
    ("M/d/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$"),
]
DOTTED_FORMAT = ("d.M.yyyy", r"^\d{1,2}\.\d{1,2}\.\d{4}$")


def parse_date(c: Column | str, formats=None) -> Column:
    """First accepted format that parses the stripped text, as DATE; else null.

    Runs of white space count as one blank, month names are English in any
    letter case, and impossible dates (31 February) do not parse. Each format
    is guarded by its shape so that, for example, a five-digit year is refused.
    """
    formats = DATE_FORMATS if formats is None else formats
    cleaned = F.regexp_replace(strip(col_of(c)), r"(?U)\s+", " ")

    def first_parse(s):
        tries = [F.when(F.regexp_like(s, F.lit("(?U)" + shape)), F.try_to_date(s, fmt)) for fmt, shape in formats]
        return F.coalesce(*tries)

    # The cleaned text is bound once as a lambda variable, so it is computed
    # once per row even where an optimizer rule copies the expression into a
    # filter (subexpressions are not shared there).
    return F.element_at(F.transform(F.array(cleaned), first_parse), 1)


def normalise_date(c: Column | str, formats=None) -> Column:
    """ISO text of the parsed date; the stripped text when no format parses; '' for null."""
    d = parse_date(c, formats)
    return F.coalesce(F.date_format(d, "yyyy-MM-dd"), strip(col_of(c)), F.lit(""))


def iso_date(c: Column | str) -> Column:
    """DATE of text written exactly ``yyyy-mm-dd`` that is a real calendar date, else null."""
    s = col_of(c)
    return F.when(F.regexp_like(s, F.lit(r"^\d{4}-\d{2}-\d{2}$")), F.try_to_date(s, "yyyy-MM-dd"))
