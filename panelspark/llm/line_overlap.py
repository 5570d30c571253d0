"""Line-level deduplication by aligning documents that share passages.

A passage is a run of whole lines with at least ``MIN_BLOCK_CHARS`` characters. Documents
are partners if one holds a passage first that the other holds too: such runs of lines
are rare even where each line is common. Each later document is aligned with its
partners by patience diff, and the aligned common passages are deleted from it. A
passage that stands elsewhere in the text, or is quoted twice, has no place in an
alignment; it is deleted by the exact list of shared passages that also found the
partners. So a document loses every passage that a document with a smaller id holds.

To list them without comparing documents, each document gives its shortest passages:
from every line on, and up to every line. Any longer shared passage is made of shortest
ones that are shared too, at a cost that grows with the number of lines only. There is
no limit on partners, and a document that thousands share passages with is one side of a
join, whose large partitions Spark splits.

A line is deleted only because a document with a smaller id holds it, so the
first holder always keeps it. Lines compare without surrounding spaces; blank
lines go with the passage around them and never make one. Null and empty texts
stay as they are. Rows that share an id are cleaned each on their own and never
against each other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.rows import map_rows, read_table, stored

MIN_BLOCK_CHARS = 100
#: Hashes of runs of lines are polynomials in BASE modulo the prime PRIME.
PRIME = (1 << 61) - 1
BASE = 0x1F3D5B79A2C4E681 % PRIME


def shortest_passages(lines: list[int], sizes: list[int]) -> Iterator[tuple[int, int, int]]:
    """(hash, first line, line after the last) of the shortest passage from and up to each line."""
    hashes, powers, chars = [0], [1], [0]
    for line, size in zip(lines, sizes):
        hashes.append((hashes[-1] * BASE + line) % PRIME)
        powers.append(powers[-1] * BASE % PRIME)
        chars.append(chars[-1] + size)
    starts = 0  # lines from which a passage ends at or before ``stop``
    for stop in range(1, len(chars)):
        before = starts
        while chars[stop] - chars[starts] >= MIN_BLOCK_CHARS:
            starts += 1
        for first in range(max(0, min(before, starts - 1)), starts):
            yield (hashes[stop] - hashes[first] * powers[stop - first]) % PRIME, first, stop


def covered(ranges: list[tuple[int, int]]) -> list[int]:
    """Numbers of the lines in any of the ranges."""
    out, at = [], 0
    for first, stop in sorted(ranges):
        out.extend(range(max(at, first), stop))
        at = max(at, stop)
    return out


def anchors(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of lines that occur once in both lists, the longest series in the same order."""
    once_a, once_b = ({x: i for i, x in enumerate(lines) if count[x] == 1}
                      for lines, count in ((a, Counter(a)), (b, Counter(b))))
    tails: list[int] = []  # smallest last place in ``b`` of a series of each length
    chains: list[tuple] = []
    for x, i in once_a.items():
        if x in once_b:
            j = once_b[x]
            n = bisect_left(tails, j)
            chain = (i, j, chains[n - 1] if n else None)
            tails[n:n + 1], chains[n:n + 1] = [j], [chain]
    out, chain = [], chains[-1] if chains else None
    while chain:
        i, j, chain = chain
        out.append((i, j))
    return out[::-1]


def aligned_runs(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Runs (first, stop) of lines in ``b`` that patience diff pairs with a run in ``a``."""
    pairs, open_parts = set(), [(0, len(a), 0, len(b))]
    while open_parts:
        a1, a2, b1, b2 = open_parts.pop()
        while a1 < a2 and b1 < b2 and a[a1] == b[b1]:
            pairs.add((a1, b1))
            a1, b1 = a1 + 1, b1 + 1
        while a1 < a2 and b1 < b2 and a[a2 - 1] == b[b2 - 1]:
            a2, b2 = a2 - 1, b2 - 1
            pairs.add((a2, b2))
        found = [(a1 + i, b1 + j) for i, j in anchors(a[a1:a2], b[b1:b2])]
        if found:
            pairs.update(found)
            for (i, j), (k, m) in zip([(a1 - 1, b1 - 1), *found], [*found, (a2, b2)]):
                open_parts.append((i + 1, k, j + 1, m))
    runs: list[list[int]] = []
    last = None
    for i, j in sorted(pairs):
        if last == (i - 1, j - 1):
            runs[-1][1] = j + 1
        else:
            runs.append([j, j + 1])
        last = i, j
    return [(first, stop) for first, stop in runs]


def document_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, version, lines, sizes) of the texts long enough to hold a passage."""
    text_lines = F.transform(F.split("text", "\n"), lambda x: F.trim(x))
    return docs.filter(F.length("text") >= MIN_BLOCK_CHARS).select(
        "doc_id", F.xxhash64("text").alias("version"),
        F.transform(text_lines, lambda x: F.xxhash64(x)).alias("lines"),
        F.transform(text_lines, F.length).alias("sizes"))


def deleted_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, version, cut): numbers of the lines to delete, for documents with any."""

    def start():
        def passages(doc_id, version, lines, sizes):
            for key, first, stop in shortest_passages(lines, sizes):
                yield key, doc_id, version, first, stop
        return passages

    def start_aligning():
        def align(doc_id, version, lines, sizes, earlier):
            runs = [(first, stop) for first, stop in aligned_runs(earlier, lines)
                    if sum(sizes[first:stop]) >= MIN_BLOCK_CHARS]
            if runs:
                yield doc_id, version, [r[0] for r in runs], [r[1] for r in runs]
        return align

    def start_cut():
        def cut(doc_id, version, firsts, stops):
            yield doc_id, version, covered(list(zip(sum(firsts, []), sum(stops, []))))
        return cut

    lines = document_lines(docs)
    passages = stored(map_rows(lines, start, "key long, doc_id long, version long, first int,"
                                             " stop int"), "passages")
    holders = passages.groupBy("key").agg(
        F.min(F.struct("doc_id", "version")).alias("holder"), F.max("doc_id").alias("last")).filter(
        "holder.doc_id < last").select("key", "holder")
    shared = stored(passages.join(holders.hint("merge"), "key").filter("holder.doc_id < doc_id").groupBy(
        "doc_id", "version", "holder").agg(F.collect_list("first").alias("firsts"),
                                           F.collect_list("stop").alias("stops")), "shared-passages")

    earlier = lines.select(F.struct("doc_id", "version").alias("holder"), F.col("lines").alias("earlier"))
    partners = shared.select("doc_id", "version", "holder").join(
        lines.dropDuplicates(["doc_id", "version"]).hint("merge"), ["doc_id", "version"]).join(
        earlier.dropDuplicates(["holder"]).hint("merge"), "holder")
    runs = map_rows(partners.select("doc_id", "version", "lines", "sizes", "earlier"), start_aligning,
                    "doc_id long, version long, firsts array<int>, stops array<int>")
    ranges = runs.union(shared.select(*runs.columns)).groupBy("doc_id", "version").agg(
        F.collect_list("firsts").alias("firsts"), F.collect_list("stops").alias("stops"))
    return map_rows(ranges, start_cut, "doc_id long, version long, cut array<int>")


def remove_overlaps(docs: DataFrame, count: str = "lines_removed") -> DataFrame:
    """``docs`` with the deletions made in ``text`` and their number in the column ``count``.

    A column that has this name already is replaced.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id",
                       F.xxhash64("text").alias("version"))
    # The same join at every size: what is broadcast would grow with the documents.
    rows = rows.join(deleted_lines(docs.select("doc_id", "text")).hint("merge"), ["doc_id", "version"],
                     "left")
    lines = F.split("row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "cut")
    text = F.when(F.col("cut").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return rows.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c)
                         for c in docs.columns if c != count),
                       F.coalesce(F.size("cut"), F.lit(0)).alias(count))


def remove_overlaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_overlaps(read_table(spark, data_dir, "documents").select("doc_id", "text"))
