"""Text column functions with Python string semantics, all JVM-side.

Spark's ``trim`` removes blanks only and ``initcap`` capitalises per blank-
separated word; the invoice rules need Unicode white space and letter runs,
so these are built from ``btrim``, Java regular expressions and higher-order
functions. None of them calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters (tab to carriage return, space, next line,
# no-break space, ogham space, the en quad to hair space range, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space).
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Python ``str.strip``)."""
    return F.btrim(col_of(c), F.lit(UNICODE_WHITESPACE))


def has_text(c: Column | str) -> Column:
    """True when the text holds a character that is not white space; false for null."""
    return F.coalesce(strip(c) != F.lit(""), F.lit(False))


def collapse_whitespace(c: Column | str) -> Column:
    """Every run of Unicode white space becomes one blank, then strip."""
    return strip(F.regexp_replace(col_of(c), r"(?U)\s+", " "))


def title_case(c: Column | str) -> Column:
    """Strip, then title-case each maximal run of letters; null or blank gives ''.

    Any non-letter ends a run, so ``o'neil-llc 3com`` becomes ``O'Neil-Llc 3Com``;
    inner white space is kept as it is.
    """
    s = strip(col_of(c))
    runs = F.regexp_extract_all(s, F.lit(r"(\p{L}+|\P{L}+)"), 1)

    def title(w: Column) -> Column:
        first = F.substring(w, 1, 1)
        start = F.when(first == "İ", first).otherwise(F.initcap(first))  # its lower case is two characters
        return F.concat(start, F.lower(w).substr(F.length(F.lower(first)) + 1, F.length(w) * 2))

    titled = F.array_join(F.transform(runs, title), "")
    return F.coalesce(F.when(s == "", F.lit("")).otherwise(titled), F.lit(""))


def upper_strip(c: Column | str) -> Column:
    """Upper-case then strip (currency codes)."""
    return strip(F.upper(col_of(c)))


def lower_strip(c: Column | str) -> Column:
    """Strip then lower-case; null counts as ''."""
    return F.coalesce(F.lower(strip(col_of(c))), F.lit(""))
