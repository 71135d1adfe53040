"""Guards on model answers: question filter, person guard, grounding in the context."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.functions.text import strip

# Words that start with a capital letter but are not names, skipped by the
# grounding check.
GROUNDING_STOP_WORDS = [
    "The", "What", "When", "Where", "Who", "How", "This", "That", "There", "They", "Their",
    "Will", "Would", "Could", "Should", "Invoice", "Total", "Amount", "Date", "Currency",
    "Vendor", "Number", "Issue", "Due", "Grand",
]

# Words that make a question ask about a person.
PERSON_KEYWORDS = ["who", "ceo", "founder", "employee", "auditor", "president", "director", "owner", "manager", "staff"]

# Company names that look like a person's name (two capitalised words) and
# do not count as one.
KNOWN_VENDOR_NAMES = [
    "Massive Dynamic", "Acme Corp", "Initech Inc", "Globex LLC", "Vandelay Industries", "Cyberdyne Systems",
    "Wonka Industries", "Nakatomi Trading", "Gekko And Co", "Aperture Labs", "Pied Piper Llc",
]

REFUSAL = "I don't know"
NUMBER_PATTERN = r"(?U)\d+\.?\d*"
ENTITY_PATTERN = r"(?U)\b[A-Z][a-z]{2,}\b"
NAME_PATTERN = r"(?U)\b([A-Z][a-z]+(?:\s+[A-Z][a-z]+)+)\b"


def question_invoice_number(q: Column) -> Column:
    """The invoice number a question names, used as the retrieval filter; null when none."""
    direct = F.regexp_extract(q, r"(?iU)INV[-\s]*\d{1,7}", 0)
    spelled = F.regexp_extract(q, r"(?iU)invoice[-\s]*(\d{1,7})", 1)
    return (F.when(direct != "", F.replace(direct, F.lit(" "), F.lit("-")))
            .when(spelled != "", F.concat(F.lit("INV-"), spelled)))


def asks_person(q: Column) -> Column:
    return F.regexp_like(q, F.lit(r"(?iU)\b(?:" + "|".join(PERSON_KEYWORDS) + r")\b"))


def names_in(answer: Column, vendors: list[str] = KNOWN_VENDOR_NAMES) -> Column:
    """Capitalised multi-word names in the answer that are not known vendor names."""
    known = F.array(*[F.lit(v.lower()) for v in vendors]) if vendors else F.array().cast("array<string>")
    found = F.regexp_extract_all(answer, F.lit(NAME_PATTERN), 1)
    return F.filter(found, lambda n: ~F.array_contains(known, F.lower(n)))


def is_refusal(answer: Column) -> Column:
    return F.lower(strip(answer)) == "i don't know"


def grounded(answer: Column, context: Column) -> Column:
    """Every number (commas removed) and named word of the answer occurs in the context."""
    ctx_plain = F.replace(context, F.lit(","), F.lit(""))
    ctx_lower = F.lower(context)
    numbers = F.regexp_extract_all(F.replace(answer, F.lit(","), F.lit("")), F.lit(NUMBER_PATTERN), 0)
    stop = F.array(*[F.lit(w) for w in GROUNDING_STOP_WORDS])
    words = F.filter(F.regexp_extract_all(answer, F.lit(ENTITY_PATTERN), 0), lambda w: ~F.array_contains(stop, w))
    return (F.forall(numbers, lambda n: F.instr(ctx_plain, n) > 0)
            & F.forall(words, lambda w: F.instr(ctx_lower, F.lower(w)) > 0))


def faithful(answer: Column, context: Column) -> Column:
    """A refusal is faithful; any other answer must be grounded in the context."""
    return is_refusal(answer) | grounded(answer, F.coalesce(context, F.lit("")))
