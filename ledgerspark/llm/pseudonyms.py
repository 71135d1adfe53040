"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

A value is validated first (Luhn digit and issuer of a card number, octets of
an IP address, the calendar of a date, ...) and then permuted by a keyed
Feistel network whose domain is exactly the values of its format. So a card
number stays a valid card number, a date a date, and the same value gets the
same pseudonym in every document, whatever its punctuation. Two values never
share one. E-mail addresses have no fixed format to permute in; they get keyed
digests for mailbox and domain.

Null texts stay null; empty texts and empty tables pass through; other columns
are kept. Numbers that fail validation are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "date", "ssn", "card", "phone", "ip", "iban")

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
MONTH = (r"(?:January|February|March|April|May|June|July|August|September|October|November|December"
         r"|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec)")
DATE = (r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4}|\d{1,2} " + MONTH + r" \d{4})(?![\d/-]|\.\d)"
        r"|\b" + MONTH + r" \d{1,2}, \d{4}(?!\d)")
#: How dates with a month's name are written, by how they begin.
WRITTEN = {r"^\d+ \w{4}": "d MMMM yyyy", r"^\d+ \w{3} ": "d MMM yyyy", r"^[A-Z]\w{3}": "MMMM d, yyyy", r"^[A-Z]\w\w ": "MMM d, yyyy"}
SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{6}[ -]\d{13})(?!\d)"
PHONE = (r"(?:(?<![\d+])\+?1[ .-]?)?(?<!\d)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<!\d)\d{3}([ .-])\d{3}\1\d{4}(?!\d)"
         r"|(?<![\d+])\+\d{1,3}(?:[ .-]\d{1,8}){1,6}(?!\d)|(?<![\d+])\+\d{8,15}(?!\d)|(?<![\d.-])0\d([ .-])\d{2}(?:\2\d{2}){3}(?!\d)")
IP = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"
#: The first group has four digits with a decimal one among them, as all networks in use do; words of code such as ``abc::def`` don't.
IP6 = (r"(?<![\w:.])(?=[A-Fa-f]{0,3}\d)[0-9A-Fa-f]{4}(?:(?::[0-9A-Fa-f]{1,4}){7}"
       r"|(?::[0-9A-Fa-f]{1,4}){0,5}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\w:])")
#: Countries that issue IBANs, then the check digits and the account, in one piece or in groups of four.
IBAN = (r"(?<![A-Za-z0-9])(?:AD|AE|AL|AT|AZ|BA|BE|BG|BH|BR|BY|CH|CR|CY|CZ|DE|DK|DO|EE|EG|ES|FI|FO|FR|GB|GE|GI|GL|GR|GT|HR|HU|IE|IL"
        r"|IQ|IS|IT|JO|KW|KZ|LB|LC|LI|LT|LU|LV|LY|MC|MD|ME|MK|MR|MT|MU|NL|NO|PK|PL|PS|PT|QA|RO|RS|SA|SC|SE|SI|SK|SM|ST|SV|TL|TN|TR|UA"
        r"|VA|VG|XK)\d{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: \d[A-Z0-9]{3}){1,6}(?: \d[A-Z0-9]{0,2})?)(?![A-Za-z0-9])")
ANY = "|".join([EMAIL, DATE, SSN, IBAN, IP6, CARD, PHONE, IP])
#: Leading digits of Visa, Mastercard, Diners Club, American Express, JCB, Discover, UnionPay and Maestro cards.
ISSUER = r"^(?:4|5[1-5]|2[2-7]|3[04-9]|6011|64[4-9]|65|62|50(?:18|20|38)|5893|6304|67(?:59|6[1-3]))"
#: 1800-01-01 to 2199-12-31: a whole Gregorian cycle of 146,097 = 189 * 773 days.
FIRST_DAY, DAYS = "1800-01-01", (189, 773)
ROUNDS = 8
#: Times a date or card number is permuted at most until it is of its kind again; each time it is so with a chance of 25 % or more.
WALK = 64


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _permute(number: Column, high: Column | int, low: Column | int, key: str, tweak: Column) -> Column:
    """A keyed permutation of 0 .. high * low - 1.

    The number is split in two digits of the mixed radix (high, low); rounds
    add a keyed hash of one to the other in turn, which can be undone.
    """
    high, low = [F.lit(x).cast("long") if isinstance(x, int) else x for x in (high, low)]

    def hashed(half: Column, i: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), tweak, i.cast("string"), half.cast("string"))
        return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")

    halves = F.struct(F.call_function("div", number, low).alias("a"), (number % low).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), halves,
        lambda s, i: F.when(i % 2 == 1, F.struct(((s["a"] + hashed(s["b"], i)) % high).alias("a"), s["b"].alias("b")))
        .otherwise(F.struct(s["a"].alias("a"), ((s["b"] + hashed(s["a"], i)) % low).alias("b"))),
        lambda s: s["a"] * low + s["b"])


def _power(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def _permute_digits(digits: Column, key: str, kind: Column | str) -> Column:
    """Permute a string of 1 to 18 digits among those of its length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    out = _permute(digits.cast("long"), _power(n - half), _power(half), key, F.concat(kind if isinstance(kind, Column) else F.lit(kind), n.cast("string")))
    return F.lpad(out.cast("string"), n, "0")


def _digits(m: Column) -> Column:
    return F.regexp_replace(m, "[^0-9]", "")


def _lay_out(m: Column, digits: Column) -> Column:
    """``m`` with its digits replaced in order, its punctuation kept."""
    return F.array_join(F.transform(F.split(m, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), digits.substr(F.length(_digits(m.substr(F.lit(1), i + 1))), F.lit(1))).otherwise(c)), "")


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of digits where those at ``doubled`` (0 or 1) from the right, and every second before, count twice."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == doubled, F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), c.cast("int") + 1))
        .otherwise(c.cast("int"))), F.lit(0), lambda a, b: a + b)


def _card(m: Column, key: str) -> Column:
    """The first digit stays; the others are permuted until an issuer has such numbers, and the last one is the check digit."""
    def replace(d: Column) -> Column:
        lead = d.substr(1, 1)
        body = F.aggregate(
            F.sequence(F.lit(1), F.lit(WALK)), d.substr(F.lit(2), F.length(d) - 2),
            lambda b, i: F.when((i == 1) | ~F.concat(lead, b).rlike(ISSUER), _permute_digits(b, key, "card")).otherwise(b))
        full = _bind(F.concat(lead, body), lambda b: F.concat(b, ((10 - _luhn_sum(b, 0) % 10) % 10).cast("string")))
        return F.when(d.rlike(ISSUER) & (_luhn_sum(d, 1) % 10 == 0), _bind(full, lambda f: _lay_out(m, f)))
    return _bind(_digits(m), replace)


def _phone(m: Column, key: str) -> Column:
    """The country code stays; the rest of the number is permuted."""
    code = F.length(F.regexp_extract(m, r"^\+?(\d{1,3})[ .-]?(?=[ (])", 1))

    def replace(d: Column) -> Column:
        new = F.concat(d.substr(F.lit(1), code), _permute_digits(d.substr(code + 1, F.length(d)), key, "phone"))
        return F.when(F.length(d).between(7, 15), _bind(new, lambda n: _lay_out(m, n)))
    return _bind(_digits(m), replace)


def _ip(m: Column, key: str) -> Column:
    octets = F.transform(F.split(m, r"\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda a, o: a * 256 + o)
    new = _bind(_permute(number, 65536, 65536, key, F.lit("ip")), lambda n: F.concat_ws(
        ".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)]))
    return F.when(F.forall(octets, lambda o: o < 256), new)


def _ip6(m: Column, key: str) -> Column:
    """Each 32 bits are permuted depending on those before, so addresses of one network stay in one; written in full."""
    groups = lambda side: F.filter(F.split(side, ":"), lambda g: g != "")

    def replace(sides: Column) -> Column:
        left, right = groups(sides[0]), groups(F.coalesce(F.get(sides, 1), F.lit("")))
        gap = 8 - F.size(left) - F.size(right)
        full = F.concat(left, F.array_repeat(F.lit("0"), gap), right)
        words = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(
            F.concat(F.lpad(F.get(full, 2 * i), 4, "0"), F.lpad(F.get(full, 2 * i + 1), 4, "0")), 16, 10).cast("long"))
        new = _bind(words, lambda w: F.transform(w, lambda x, i: _permute(
            x, 65536, 65536, key, F.concat(F.lit("ip6"), F.array_join(F.slice(w, F.lit(1), i), ":")))))
        text = F.array_join(F.transform(new, lambda x: F.lower(F.concat_ws(
            ":", F.hex(F.shiftright(x, 16)), F.hex(x % 65536)))), ":")
        return F.when((gap > 0) == (F.size(sides) == 2), text)
    return _bind(F.split(m, "::"), replace)


def _remainder(text: Column) -> Column:
    """Remainder by 97 of the number that ``text`` is once A to Z are written as 10 to 35."""
    return F.aggregate(F.split(text, ""), F.lit(0), lambda a, c: F.when(
        c.rlike("[0-9]"), (a * 10 + c.cast("int")) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97))


def _iban(m: Column, key: str) -> Column:
    """Country and letters stay; the account's digits are permuted, and the check digits are made to fit."""
    def check(country: Column, account: Column) -> Column:
        return F.lpad((98 - _remainder(F.concat(account, country, F.lit("00")))).cast("string"), 2, "0")

    def replace(plain: Column) -> Column:
        country, account = plain.substr(1, 2), plain.substr(F.lit(5), F.length(plain))

        def permuted(d: Column) -> Column:
            # At most 18 digits are permuted at once; the later ones depend on the earlier ones.
            head = F.greatest(F.length(d) - 18, F.lit(0))
            first, rest = d.substr(F.lit(1), head), d.substr(head + 1, F.length(d))
            parts = F.transform(F.array(F.struct(first.alias("d"), F.lit("").alias("after")), F.struct(rest.alias("d"), first.alias("after"))),
                                lambda p: F.when(p["d"] != "", _permute_digits(p["d"], key, F.concat(F.lit("iban"), country, p["after"], F.lit("/")))).otherwise(""))
            return F.array_join(parts, "")
        new = _bind(_bind(_digits(account), permuted), lambda d: _lay_out(account, d))
        text = _bind(new, lambda a: _bind(F.concat(check(country, a), _digits(a)), lambda d: _lay_out(m, d)))
        return F.when(plain.substr(3, 2) == check(country, account), text)
    return _bind(F.regexp_replace(m, " ", ""), replace)


def _ssn(m: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999."""
    area, group, serial = [F.split(m, "-")[i].cast("long") for i in range(3)]
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    number = (area - F.when(area > 666, 2).otherwise(1)) * (99 * 9999) + (group - 1) * 9999 + serial - 1

    def text(n: Column) -> Column:
        a = F.floor(n / (99 * 9999))
        return F.format_string("%03d-%02d-%04d", a + F.when(a >= 665, 2).otherwise(1),
                               F.floor(n % (99 * 9999) / 9999) + 1, n % 9999 + 1)
    return F.when(valid, _bind(_permute(number, 898, 99 * 9999, key, F.lit("ssn")), text))


def _date(m: Column, key: str) -> Column:
    """Year first with dashes, day first with dots; with slashes month first, or day first where that is no date; or with the month's name.

    Days up to the 12th and later ones are permuted among themselves. So a date
    that can only be read day first stays one, and never meets another's pseudonym.
    """
    first = F.lit(FIRST_DAY).cast("date")
    late = lambda day: F.dayofmonth(F.date_add(first, day.cast("int"))) > 12
    month_first = F.try_to_date(m, "MM/dd/yyyy")
    date = (F.when(m.contains("-"), F.try_to_date(m, "yyyy-MM-dd"))
            .when(m.contains("/"), F.coalesce(month_first, F.try_to_date(m, "dd/MM/yyyy")))
            .when(m.contains("."), F.try_to_date(m, "dd.MM.yyyy")))
    for begin, form in WRITTEN.items():
        date = date.when(m.rlike(begin), F.try_to_date(m, form))

    def moved(day: Column) -> Column:
        return _bind(late(day), lambda kind: F.aggregate(
            F.sequence(F.lit(1), F.lit(WALK)), day,
            lambda d, i: F.when((i == 1) | (late(d) != kind), _permute(d, *DAYS, key, F.lit("date"))).otherwise(d)))

    def text(day: Column) -> Column:
        new = F.date_add(first, day.cast("int"))
        out = (F.when(m.contains("-"), F.date_format(new, "yyyy-MM-dd")).when(m.contains("."), F.date_format(new, "dd.MM.yyyy"))
               .when(month_first.isNotNull(), F.date_format(new, "MM/dd/yyyy")).when(m.contains("/"), F.date_format(new, "dd/MM/yyyy")))
        for begin, form in WRITTEN.items():
            out = out.when(m.rlike(begin), F.date_format(new, form))
        return out
    return _bind(F.datediff(date, first).cast("long"), lambda day: F.when(
        day.between(0, DAYS[0] * DAYS[1] - 1), _bind(moved(day), text)))


def _email(m: Column, key: str) -> Column:
    part = lambda x, n: F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(x)), 256), 1, n)
    return F.concat(F.lit("u"), part(m, 12), F.lit("@d"), part(F.substring_index(m, "@", -1), 8), F.lit(".invalid"))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and ``replaced``: how many of each kind.

    ``key`` is the secret that fixes the permutations; keep it outside the
    data. The same key links values across tables and runs.
    """
    whole = lambda p: f"^(?:{p})$"

    def pseudonym(m: Column) -> Column:
        found = [(m.contains("@"), "email", _email), (m.rlike(whole(DATE)), "date", _date), (m.rlike(whole(SSN)), "ssn", _ssn),
                 (m.rlike(whole(IBAN)), "iban", _iban), (m.rlike(whole(IP6)), "ip", _ip6), (m.rlike(whole(CARD)), "card", _card), (m.rlike(whole(IP)), "ip", _ip)]
        out = lambda kind, f: F.struct(F.lit(kind).alias("kind"), f(m, key).alias("new"))
        chosen = F.when(found[0][0], out("email", _email))
        for test, kind, f in found[1:]:
            chosen = chosen.when(test, out(kind, f))
        return _bind(chosen.otherwise(out("phone", _phone)), lambda s: F.struct(
            F.when(s["new"].isNotNull(), s["kind"]).alias("kind"), F.coalesce(s["new"], m).alias("new")))

    text = F.col("text")
    hits = F.when(text.rlike(ANY), F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), pseudonym))
    marked = docs.withColumn("_hits", hits)
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.flatten(F.transform(F.arrays_zip(between.alias("b"), F.col("_hits").alias("h")), lambda p: F.array(
        p["b"], F.coalesce(p["h"]["new"], F.lit(""))))), "")
    counts = F.struct(*[F.coalesce(F.size(F.filter("_hits", lambda h: h["kind"] == k)), F.lit(0)).alias(k) for k in KINDS])
    names = [c for c in docs.columns if c != "replaced"]
    return (marked.withColumn("replaced", counts)
            .withColumn("text", F.when(F.col("_hits").isNotNull(), joined).otherwise(text))
            .select(*names, "replaced"))


def pseudonymised_documents(spark, tables_dir: str, key: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data, and the replacements of each kind."""
    out = pseudonymise(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), key)
    return out.select("doc_id", "text", *[F.col(f"replaced.{k}").cast("long").alias(f"n_{k}") for k in KINDS])
