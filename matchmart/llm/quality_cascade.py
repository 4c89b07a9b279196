"""Quality rules as a short-circuit cascade.

A rule rejects a document by a condition on its text.  On a sample, the cascade measures what each
rule costs and how much it rejects, and then tests the rules in falling order of rejections per
cost, so that most bad documents leave before the dear rules run.  A document is kept if no rule
rejects it, whatever the order.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.expressions import let

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5
REPEATS = 20
SAMPLE_TASKS = 8


def words(text: Column) -> Column:
    """The words of a text, in order; null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_chars(word_array: Column) -> Column:
    return F.length(F.array_join(word_array, "")).cast("long")


def symbols(text: Column) -> Column:
    """Characters that mark tables, markup and junk rather than prose."""
    return F.coalesce(F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")), F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: line.rlike(WORD))
    return let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long")


def repeated_words(word_array: Column) -> Column:
    """Words inside any window of five words that the text holds twice or more."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(by_hash: Column) -> Column:
            same = lambda a, b: F.coalesce(F.get(by_hash, a).getField("h") == b.getField("h"), F.lit(False))
            twice = F.filter(by_hash, lambda w, k: same(k - 1, w) | same(k + 1, w))
            return F.sort_array(F.transform(twice, lambda w: w.getField("i")))

        def total(at: Column) -> Column:
            reach = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW))))
            return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

        return let(let(placed, positions), total)

    def distinct_first(own: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(own) - WINDOW)
        windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(WINDOW)]))
        return let(windows, lambda all_: F.when(F.size(F.array_distinct(all_)) == F.size(all_), 0).otherwise(covered(all_)))

    return F.when(F.size(word_array) <= WINDOW, F.lit(0)).otherwise(let(word_array, distinct_first)).cast("long")


@dataclass(frozen=True)
class Counts:
    """Expressions for the counts that rules compare."""

    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_repeat_words: Column

    @classmethod
    def of_text(cls, text: Column) -> "Counts":
        """Each count straight from the text, so that a rule costs only what it needs itself."""
        blank = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
        return cls(F.regexp_count(text, F.lit(WORD)), F.length(blank), symbols(text), repeated_words(words(text)))


def rules_of(text: Column, counts: Counts) -> dict[str, Column]:
    """Conditions under which a text is no prose: too short, repetitive, markup, shouting or noise."""
    letters = F.length(F.regexp_replace(text, r"\PL+", ""))
    capitals = F.length(F.regexp_replace(text, r"\P{Lu}+", ""))
    return {
        "few_words": counts.n_words < 10,
        "repeated_words": counts.n_repeat_words * 100 > counts.n_words * 20,
        "symbols": counts.n_symbols * 10 > counts.n_words,
        "word_length": (counts.word_chars < counts.n_words * 2) | (counts.word_chars > counts.n_words * 15),
        "letters": letters * 2 < counts.word_chars,
        "capitals": capitals * 2 > letters,
    }


def rule_worth(sample: DataFrame, rules: Mapping[str, Column]) -> dict[str, float]:
    """Rejected rows per second of every rule on a sample.

    The time of a job that tests nothing is taken off.  A rule too quick to stand out from it is
    tested on every row ``REPEATS`` times over.
    """

    def timed(reject: Column, copies: int) -> tuple[int, float]:
        rows = sample.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
        began = time.perf_counter()
        return rows.agg(F.count_if(reject)).first()[0] // copies, time.perf_counter() - began

    sample = sample.repartition(SAMPLE_TASKS).cache()  # few rows from all over the table: the jobs below stay short
    try:
        if not sample.count():
            return dict.fromkeys(rules, 0.0)
        timed(F.lit(False), 1)
        idle, worth = timed(F.lit(False), 1)[1], {}
        for name, reject in rules.items():
            copies = 1
            rejected, seconds = timed(reject, copies)
            if seconds < 3 * idle:
                copies = REPEATS
                seconds = timed(reject, copies)[1]
            worth[name] = rejected / max((seconds - idle) / copies, 1e-6)
        return worth
    finally:
        sample.unpersist()


def cascade_order(docs: DataFrame, text_col: str, sample_rows: int) -> list[str]:
    """Names of the rules by falling rejections per second on about ``sample_rows`` whole texts.

    Timing differs from run to run, and so may the order; the set of rejected documents doesn't.
    """
    share = sample_rows / max(docs.count(), 1)
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = texts.sample(share, seed=0) if share < 1 else texts
    worth = rule_worth(sample, rules_of(F.col("text"), Counts.of_text(F.col("text"))))
    return sorted(worth, key=lambda name: -worth[name])


def first_rejection(rules: Mapping[str, Column], order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects, or null; later rules are not evaluated."""
    chain = F
    for name in order:
        chain = chain.when(F.coalesce(rules[name], F.lit(False)), F.lit(name))
    return chain if order else F.lit(None).cast("string")


def judge(docs: DataFrame, text_col: str = "text", sample_rows: int = 2000) -> DataFrame:
    """``doc`` (the document's row), the counts behind the rules, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with under 10 words, or with over a fifth of their words in repeated
    windows.  A text is kept unless a rule of the cascade, these two included, rejects it.  Null and
    empty texts have no words and fail.  Repeated rows are judged each for itself.  The order of the
    rules is found on about ``sample_rows`` rows from all over the table.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = rows.withColumn("words", words(F.col("text"))).select(
        "doc", "text", F.size("words").cast("long").alias("n_words"), word_chars(F.col("words")).alias("word_chars"),
        symbols(F.col("text")).alias("n_symbols"), repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    rules = rules_of(F.col("text"), Counts(*map(F.col, ("n_words", "word_chars", "n_symbols", "n_repeat_words"))))
    kept = first_rejection(rules, cascade_order(docs, text_col, sample_rows)).isNull()
    return counted.withColumns({"base_failed": rules["few_words"] | rules["repeated_words"], "kept": kept}).drop("text")


def keep_good(docs: DataFrame, text_col: str = "text", sample_rows: int = 2000) -> DataFrame:
    """The documents that ``judge`` keeps, with all of their columns.

    Every rule reads the text itself, so a rejected document costs nothing beyond the rule that
    rejects it.  Nulls, empty texts and repeated rows are treated as in ``judge``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = cascade_order(docs, text_col, sample_rows)
    return docs.where(first_rejection(rules_of(text, Counts.of_text(text)), order).isNull())
