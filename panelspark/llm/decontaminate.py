"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Texts are normalised to words: A-Z in lower case, every other ASCII character
except digits and letters is a separator, all other characters belong to
words. Each window of ten consecutive words of a test item is a pattern (an
item of fewer words is one pattern as a whole), and a document is scanned once
for all patterns. Word numbers of the hits are then mapped to offsets in the
original text.

Test sets are small next to the corpus, so their text is sent to the tasks.
Its size is checked first: beyond ``BLOCK_CHARS`` it is cut into blocks, and a
task takes a batch of documents through one block's automaton after another, so
it never holds more than one.

Null or empty texts have no words and no hits; items without words match
nothing; items that repeat count once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.rows import map_slices, read_table

WINDOW_WORDS = 10
#: Characters of benchmark text in one automaton (some 60 trie nodes each at most).
BLOCK_CHARS = 1_000_000
#: Documents that pass through a block's automaton before the next is built.
BATCH_ROWS = {True: 128, False: 1_000}

NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
               for b in range(256))
WORD = re.compile(rb"[^ ]+")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


def searchable(tokens: list[bytes]) -> str:
    """Words between single spaces, each UTF-8 byte as one character."""
    return (b" " + b" ".join(tokens) + b" ").decode("latin-1")


def build_automaton(items: list[tuple[str, str]]) -> ahocorasick.Automaton | None:
    """Automaton whose values are (words in the pattern, ids of its items)."""
    patterns: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        tokens = words(text)
        for at in range(max(1, len(tokens) - WINDOW_WORDS + 1) if tokens else 0):
            window = tokens[at:at + WINDOW_WORDS]
            patterns.setdefault(searchable(window), (len(window), set()))[1].add(item_id)
    if not patterns:
        return None
    automaton = ahocorasick.Automaton()
    for pattern, value in patterns.items():
        automaton.add_word(pattern, value)
    automaton.make_automaton()
    return automaton


def hits(automaton, tokens: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
    """Ranges of word numbers inside any match, and the items that occur."""
    if automaton is None or not tokens:
        return [], set()
    text = searchable(tokens)
    ranges, items = [], set()
    counted, word = 0, 0  # word: words that end before position ``counted``
    for end, (length, ids) in automaton.iter(text):
        word += text.count(" ", counted, end + 1)
        counted = end + 1
        ranges.append((word - 1 - length, word - 1))
        items |= ids
    return ranges, items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def original_spans(text: str, ranges: list[tuple[int, int]]) -> list[dict]:
    """Character offsets in ``text`` of ranges of word numbers."""
    if not ranges:
        return []
    raw = text.encode()
    at = [m.span() for m in WORD.finditer(raw.translate(NORMAL))]
    return [{"start": len(raw[:at[a][0]].decode()), "end": len(raw[:at[b - 1][1]].decode())}
            for a, b in ranges]


def item_blocks(items: DataFrame, block_chars: int) -> list:
    """The benchmark as broadcast lists of (id, text) of bounded size; a null id is empty."""
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text").filter(
        "text is not null").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + size // block_chars
    block = F.pmod(F.xxhash64("text"), F.lit(n))
    return [items.sparkSession.sparkContext.broadcast(
        [tuple(r) for r in items.filter(block == i).collect()]) for i in range(n)]


def find_benchmark_text(docs: DataFrame, items: DataFrame,
                        block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs``: words, words hit, items found and hit spans."""
    blocks = item_blocks(items, block_chars)

    def start():
        single = build_automaton(blocks[0].value) if len(blocks) == 1 else None

        def scan(rows):
            texts = [(doc_id, text or "", words(text)) for doc_id, text in rows]
            found = [([], set()) for _ in rows]
            for block in blocks:
                automaton = single if len(blocks) == 1 else build_automaton(block.value)
                for (_, _, tokens), (ranges, ids) in zip(texts, found):
                    more = hits(automaton, tokens)
                    ranges += more[0]
                    ids |= more[1]
            for (doc_id, text, tokens), (ranges, ids) in zip(texts, found):
                ranges = merged(ranges)
                yield (doc_id, len(tokens), sum(b - a for a, b in ranges), len(ids),
                       hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(),
                       bool(ranges), original_spans(text, ranges))
        return scan

    return map_slices(
        docs.select("doc_id", "text"), start,
        "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string,"
        " contaminated boolean, spans array<struct<start: long, end: long>>",
        slice_rows=BATCH_ROWS[len(blocks) == 1])


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of ``docs`` that hold no benchmark window, all columns unchanged."""
    blocks = item_blocks(items, BLOCK_CHARS)

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        single = build_automaton(blocks[0].value) if len(blocks) == 1 else None
        for texts in batches:
            tokens = texts.map(words)
            hit = tokens.map(lambda _: False)
            for block in blocks:
                automaton = single if len(blocks) == 1 else build_automaton(block.value)
                hit |= tokens.map(lambda t: bool(hits(automaton, t)[0]))
            yield ~hit.astype(bool)

    return docs.filter(clean(docs["text"]))


def benchmark_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_benchmark_text(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"))
