"""Quality rules as a short-circuit cascade ordered by rejections per cost.

Every rule looks at one whole text and may reject it. Rules differ in price
(counting words is cheap, finding repeated phrases is not) and in how many
texts they reject, so a bounded sample is measured first and the rules then
run in descending order of rejections per second; the first rejection ends the
work on a text. The order changes only the cost: a text is kept exactly when no
rule rejects it, whatever the sample was.

Words are runs of characters other than space and the ASCII controls tab to
carriage return. A null text has no words and is rejected as too short.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.rows import map_rows, read_table

#: Texts measured to order the rules; the bound of what the sample may hold.
SAMPLE_ROWS = 500
MIN_WORDS = 50
MAX_REPEATED_PCT = 50
MAX_SYMBOLS_PER_100_WORDS = 20
MAX_DUPLICATE_LINE_PCT = 50
MAX_MEAN_WORD_CHARS = 25

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")


class Profile:
    """Measures of one text, each computed when a rule first asks for it."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[str]:
        return WORD.findall(self.text)

    @cached_property
    def word_chars(self) -> int:
        return sum(map(len, self.words))

    @cached_property
    def symbols(self) -> int:
        return len(SYMBOL.findall(self.text))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if WORD.search(line)]

    @cached_property
    def duplicate_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words inside a three-word window that the text holds at least twice."""
        w = self.words
        windows = list(zip(w, w[1:], w[2:]))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        total, covered = 0, 0  # covered: words before this index are counted already
        for i, window in enumerate(windows):
            if counts[window] > 1:
                total += i + 3 - max(i, covered)
                covered = i + 3
        return total


def too_short(p: Profile) -> bool:
    return len(p.words) < MIN_WORDS


def repetitive(p: Profile) -> bool:
    return 100 * p.repeated_words > MAX_REPEATED_PCT * len(p.words)


def symbol_heavy(p: Profile) -> bool:
    return 100 * p.symbols > MAX_SYMBOLS_PER_100_WORDS * len(p.words)


def repeated_lines(p: Profile) -> bool:
    return 100 * p.duplicate_lines > MAX_DUPLICATE_LINE_PCT * len(p.lines)


def unbroken(p: Profile) -> bool:
    return p.word_chars > MAX_MEAN_WORD_CHARS * len(p.words)


RULES = {rule.__name__: rule
         for rule in (too_short, repetitive, symbol_heavy, repeated_lines, unbroken)}


def rule_order(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, most rejections per second of work first.

    Spark takes the sample from the first partitions that hold enough rows and reads
    no others.
    """
    rejected, seconds = Counter(), Counter()
    for row in docs.select("text").take(sample_rows):
        for name, rule in RULES.items():
            profile, began = Profile(row.text), time.perf_counter()
            rejected[name] += rule(profile)
            seconds[name] += time.perf_counter() - began + 1e-9
    return sorted(RULES, key=lambda name: -rejected[name] / (seconds[name] or 1))


def first_rejection(profile: Profile, order: list[str]) -> str | None:
    return next((name for name in order if RULES[name](profile)), None)


def keep_good(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``text`` passes every rule, all columns unchanged."""
    order = rule_order(docs)

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        return pd.Series([first_rejection(Profile(t), order) is None for t in texts], dtype=bool)

    return docs.filter(passes(docs["text"]))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its measures, the verdict and the deciding rule.

    ``rejected_by`` is the rule that ended the cascade (null if kept); with
    several rules against a text, which one it is depends on the order.
    """
    order = rule_order(docs)

    def start():
        def report(doc_id, text):
            p = Profile(text)
            by = first_rejection(p, order)
            yield (doc_id, len(p.words), p.word_chars, p.symbols, p.duplicate_lines,
                   p.repeated_words, too_short(p) or repetitive(p), by is None, by)
        return report

    return map_rows(
        docs.select("doc_id", "text"), start,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, base_failed boolean, kept boolean, rejected_by string")


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_report(read_table(spark, data_dir, "documents"))
