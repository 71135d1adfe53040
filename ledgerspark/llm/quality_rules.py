"""Tell good texts from bad ones by rules that vote, without any labels.

Each rule looks at one trait of a text and votes good, bad or not at all. How
often each rule is right is not given: expectation maximisation finds it from
how the rules agree over the whole corpus. A text is kept if, with votes
weighed that way, it is more probably good than bad. So one reliable warning
outweighs many rules that nearly every text satisfies, and no single rule
rejects a text.

The votes of all texts are counted per combination, of which there are at most
three to the power of the number of rules, and only those counts are iterated on.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Null and empty texts have no words and are not
kept. Repeated rows are judged each; further columns and their names don't
matter. Very long texts are measured whole; a task holds the words of one text.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.steps import written

SPACE = r" \t-\r"
WINDOW = 5
#: Texts with fewer words, or with a larger share of words in repeated windows, are never kept.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class Rule:
    """A vote on ``trait``: good within ``good`` (both ends included), bad outside ``fair``, none between the two."""

    name: str
    trait: str  # SQL over the measured columns; null: no vote
    good: tuple[float, float]
    fair: tuple[float, float]

    def vote(self) -> Column:
        x = F.expr(self.trait)
        return (F.when(x.isNull(), 0).when(x.between(*self.good), 1).when(~x.between(*self.fair), -1)
                .otherwise(0).cast("tinyint"))


RULES = [
    Rule("length", "n_words", (50, 1e12), (LEAST_WORDS, 1e12)),
    Rule("word_length", "word_chars / nullif(n_words, 0)", (3, 10), (2.5, 14)),
    Rule("symbols", "n_symbols / nullif(n_words, 0)", (0, 0.02), (0, 0.1)),
    Rule("repeated_words", "n_repeat_words / nullif(n_words, 0)", (0, 0.05), (0, 0.2)),
    Rule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", (0, 0.05), (0, 0.3)),
    Rule("capitals", "n_capitals / nullif(n_letters, 0)", (0, 0.15), (0, 0.4)),
    Rule("letters", "n_letters / nullif(word_chars, 0)", (0.9, 1), (0.75, 1)),
    Rule("lettered_words", "n_lettered / nullif(n_words, 0)", (0.9, 1), (0.8, 1)),
    Rule("exclamations", "n_exclamations / nullif(n_words, 0)", (0, 0.03), (0, 0.1)),
]

#: Where the search for the rules' rates starts: the share of good votes among the votes on good texts and on bad ones, and the share of good texts.
START_GOOD, START_BAD, START_SHARE = 0.995, 0.8, 0.8
#: Each starting rate counts as much as this many texts, so that a handful of texts can't overturn it.
START_WEIGHT = 10
#: Rules are written to warn rarely about good texts and more often about bad ones, so no rule's share of good votes is estimated
#: lower than the first value on good texts, or higher than the second on bad ones. Without these bounds the two groups found are
#: often not good and bad texts, but texts with one kind of fault and all others.
LEAST_ON_GOOD, MOST_ON_BAD = 0.99, 0.9
MOST_STEPS, CLOSE_ENOUGH = 60, 1e-4


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often lambdas in ``use`` read it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(windows: Column, width: int = WINDOW) -> Column:
    """How many words lie in runs of ``width`` words that occur at least twice, from the runs' hashes in order."""
    def starts(p):  # hashes with their places, sorted: equal ones are neighbours
        same = lambda e, i: F.coalesce(F.get(p, i - 1)["h"] == e["h"], F.lit(False)) | F.coalesce(
            F.get(p, i + 1)["h"] == e["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(p, same), lambda e: e["i"]))

    places = _bound(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), starts)
    covered = _bound(places, lambda s: F.aggregate(
        F.zip_with(s, F.slice(s, 2, F.greatest(F.size(s), F.lit(1))), lambda a, b: F.least(F.lit(width), b - a)),
        F.lit(0), lambda total, n: total + n))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def measured(docs: DataFrame) -> DataFrame:
    """The traits of every text of ``docs``: doc_id and counts of words, characters, lines and repeats."""
    count = lambda chars: F.length(F.regexp_replace("text", f"[^{chars}]+", "")).cast("long")
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.regexp_like(line, F.lit(f"[^{SPACE}]")))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = texts.select(
        "doc_id", F.regexp_extract_all("text", F.lit(f"[^{SPACE}]+"), F.lit(0)).alias("words"),
        F.length(F.regexp_replace("text", f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        count("#*$%&|<>").alias("n_symbols"), count("!").alias("n_exclamations"), count(r"\p{L}").alias("n_letters"),
        count(r"\p{Lu}").alias("n_capitals"), lines.alias("lines"))
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1))),
        lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))
    hashed = cut.select("*", windows.alias("windows"))
    return hashed.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), "n_letters", "n_capitals", "n_exclamations",
        F.size(F.filter("words", lambda w: F.regexp_like(w, F.lit(r"\p{L}")))).cast("long").alias("n_lettered"))


@dataclass(frozen=True)
class Rates:
    """What the rules' votes are worth: the share of good texts, and per rule the share of good votes on good and on bad texts."""

    share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def probability(self, votes: list[str]) -> Column:
        """The probability that a text with these vote columns is good."""
        odds = F.lit(log(self.share / (1 - self.share)))
        for vote, g, b in zip(votes, self.on_good, self.on_bad):
            odds = odds + F.when(F.col(vote) == 1, log(g / b)).when(F.col(vote) == -1, log((1 - g) / (1 - b))).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def learn_rates(votes: DataFrame, names: list[str]) -> Rates:
    """Estimate the rules' rates from the vote columns ``names`` of all texts, by expectation maximisation.

    With no texts at all the starting rates are returned.
    """
    counts = written(votes.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "vote-counts")
    rates = Rates(START_SHARE, (START_GOOD,) * len(names), (START_BAD,) * len(names))
    for _ in range(MOST_STEPS):
        p = counts.select("*", rates.probability(names).alias("p"))
        good, bad = F.col("n") * F.col("p"), F.col("n") * (1 - F.col("p"))
        sums = [F.sum(good), F.sum(bad)]
        for v in names:
            sums += [F.sum(F.when(F.col(v) == 1, w).otherwise(0.0)) for w in (good, bad)]
            sums += [F.sum(F.when(F.col(v) != 0, w).otherwise(0.0)) for w in (good, bad)]
        n_good, n_bad, *each = [x or 0.0 for x in p.agg(*sums).first()]
        rate = lambda hits, all_, start: (hits + START_WEIGHT * start) / (all_ + START_WEIGHT)
        new = Rates(rate(n_good, n_good + n_bad, START_SHARE),
                    tuple(max(LEAST_ON_GOOD, rate(each[k], each[k + 2], START_GOOD)) for k in range(0, len(each), 4)),
                    tuple(min(MOST_ON_BAD, rate(each[k + 1], each[k + 3], START_BAD)) for k in range(0, len(each), 4)))
        change = max(abs(a - b) for a, b in zip((new.share, *new.on_good, *new.on_bad), (rates.share, *rates.on_good, *rates.on_bad)))
        rates = new
        if change < CLOSE_ENOUGH:
            break
    return rates


def judged(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Measure all texts, learn what each rule is worth, and add good_probability, base_failed and kept."""
    names = [f"vote_{r.name}" for r in rules]
    traits = written(measured(docs).select("*", *[r.vote().alias(n) for r, n in zip(rules, names)]), "traits")
    rates = learn_rates(traits, names)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (traits.withColumn("good_probability", rates.probability(names)).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5)))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Judge all documents: their counts, the verdict, and the probability behind it."""
    return judged(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability")
