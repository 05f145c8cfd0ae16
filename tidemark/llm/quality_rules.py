"""Document quality from rules that vote, without labels.

Each rule votes good, bad or abstains on a document. Expectation-maximisation
over the counts of vote patterns (at most 3 to the power of the number of
rules, whatever the corpus) estimates how often each rule is right, starting
from a first guess that keeps its weight and from an expected share of good
documents, which is a parameter. The posterior probability of quality then
replaces a filter that every rule must pass.

Only DataFrame functions touch the documents; each text is split and measured
once, and the small measures are stored for the two steps that need them.

Defined results: a null or empty text has no words and fails; repeated rows
are judged alike; extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import written
from tidemark.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
ROUNDS = 50
GOOD_SHARE = 0.9  # expected share of good documents, before any rule votes
FIRST_ACCURACY = 0.9
FIRST_WEIGHT = 2.0  # how much the first guess at a rule's accuracy counts for each vote that the rule casts


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a window of five words that occurs at least twice."""
    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, k: F.coalesce(F.least(F.get(places, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeats(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        places = let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: (x["h"] == F.get(s, k + 1)["h"]) | (x["h"] == F.get(s, k - 1)["h"])), lambda x: x["k"])))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(places, covered))

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1))
        return F.transform(starts, lambda h, k: F.xxhash64(h, *[F.get(hashes, k + i) for i in range(1, WINDOW)]))

    return F.when(F.size(words) < WINDOW, 0).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(windows(h), repeats)))


def measures(text: Column) -> Column:
    """A struct of counts for one text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    words = F.filter(F.split(text, SPACE + "+"), lambda w: w != "")
    return let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]+")).cast("long").alias("n_symbol_runs"),
        F.regexp_count(text, F.lit(r"\p{Lu}{3}")).cast("long").alias("n_capital_runs"),
        (F.length(text) - F.length(F.translate(text, "!?", ""))).cast("long").alias("n_exclamations"),
    ))


def votes(m: Column) -> dict[str, Column]:
    """Each rule's vote: -1 for bad, 1 for good, 0 to abstain.

    A sound look in one respect says little about the others, so these rules
    only speak up against a text; the share of good texts speaks for it.
    """
    n = F.greatest(m["n_words"], F.lit(1))
    share = lambda name: m[name] / n
    against = lambda bad: F.when(bad, -1).otherwise(0)
    return {
        "symbols": against(share("n_symbols") > 0.1),
        "symbol_runs": against(share("n_symbol_runs") > 0.1),
        "capitals": against(share("n_capital_runs") > 0.3),
        "exclamations": against(share("n_exclamations") > 0.2),
        "repeated_words": against(share("n_repeat_words") > 0.2),
        "repeated_lines": against(share("n_dup_lines") > 0.05),
        # The longer a text, the more it reuses words: from some length on, new words grow only with a power of it.
        "variety": against(m["n_distinct_words"] < F.least(0.25 * n, 6.15 * F.pow(n, F.lit(0.6)))),
        "word_length": against((m["word_chars"] < 2.5 * n) | (m["word_chars"] > 15 * n)),
    }


def fit(patterns: list[tuple[tuple[int, ...], int]], good: float) -> list[float]:
    """Each rule's accuracy (how often it is right when it votes), from counts of vote patterns.

    The first guess weighs in proportion to a rule's votes. So the same mix of
    texts gives the same accuracies at any size, and none falls to a half, where
    a vote against a text would begin to speak for it.
    """
    rules = len(patterns[0][0]) if patterns else 0
    cast = [sum(count for pattern, count in patterns if pattern[j]) for j in range(rules)]
    accuracy = [FIRST_ACCURACY] * rules
    for _ in range(ROUNDS):
        right = [FIRST_ACCURACY * FIRST_WEIGHT * c for c in cast]
        for pattern, count in patterns:
            p = posterior(good, accuracy, pattern)
            for j, v in enumerate(pattern):
                if v:
                    right[j] += count * (p if v > 0 else 1 - p)
        accuracy = [r / ((FIRST_WEIGHT + 1) * c) if c else FIRST_ACCURACY for r, c in zip(right, cast)]
    return accuracy


def posterior(good: float, accuracy: list[float], pattern: tuple[int, ...]) -> float:
    """The chance that a text with these votes is good; an abstention says nothing."""
    log_odds = math.log(good / (1 - good)) + sum(v * math.log(a / (1 - a)) for v, a in zip(pattern, accuracy))
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, log_odds))))


def judge(docs: DataFrame, good_share: float = GOOD_SHARE) -> DataFrame:
    """The measures of each row of ``docs(doc_id, text)``, ``quality`` (the posterior), ``base_failed`` and ``kept``."""
    measured = written(docs.select("doc_id", measures(F.col("text")).alias("m")), "measures")
    rules = votes(F.col("m"))
    voted = measured.select("doc_id", "m.*", *[v.alias(f"vote_{name}") for name, v in rules.items()])
    names = [f"vote_{name}" for name in rules]
    patterns = [(tuple(row[:-1]), row[-1]) for row in voted.groupBy(*names).count().collect()]
    accuracy = fit(patterns, good_share)
    log_odds = F.lit(math.log(good_share / (1 - good_share)))
    for name, right in zip(names, accuracy):
        log_odds = log_odds + F.col(name) * math.log(right / (1 - right))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (voted.withColumn("quality", 1 / (1 + F.exp(-log_odds)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality") >= 0.5)))


def query(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for all documents."""
    return judge(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
