"""Removal of every passage of ``WINDOW`` words that occurs more than once.

All copies go, the first one too. The reference blocks of a text are its words 0 to 17,
18 to 35 and so on. Any window of 35 words holds a whole one, so if the window occurs
elsewhere, that block does too, at any offset. Every block is therefore indexed with its
place, and the corpus is probed with the hash of every 18 consecutive words; a hit is a
block found more than once. Hits are then extended: the windows around a hit are looked
up the same way, and those that occur once are taken out again. What is left of the
windows around hits covers the repeated passages exactly.

Hashes travel sorted into bins of bounded size. Within a slice of rows equal hashes are
merged first, so a passage that a third of all documents hold reaches its bin once per
slice. Windows compare by 64-bit hashes.

Words are runs of characters other than space and the ASCII controls tab to carriage
return; nothing else is normalised. Null and empty texts have no words. A repeated row is
a copy like any other, so both lose all windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelspark.llm.byte_hash import BASE, INVERSE, mix, power_table
from panelspark.llm.rows import map_slices, read_table, stored

WINDOW = 35
BLOCK = (WINDOW + 1) // 2
#: Rows whose hashes are merged before they are sent.
SLICE_ROWS = 256
#: Characters of text whose hashes share a bin; bounds what a task holds at once.
BIN_CHARS = 1 << 25
#: A row is known by its id (0 if null) and a hash of its id and text.
KEY = ["id", "version"]

#: What a slice of rows sends to a bin: hashes that it holds once, hashes that it holds
#: more often, and questions whether a hash occurs elsewhere: ``asks`` of them for each
#: id and version, at these word numbers. Without ``asked`` the answer is yes already.
PART = ("bin int, once array<{0}>, often array<{0}>, id array<long>, version array<long>,"
        " asks array<int>, at array<int>, asked array<{0}>")
ANSWER = "id long, version long, at int"


class Slice:
    """The words of some texts in one array, with the hashes of windows of any size."""

    def __init__(self, texts: list[str | None]):
        words = [(text or "").encode().split() for text in texts]
        words = [w if len(w) >= WINDOW else [] for w in words]
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        n = int(self.sizes.sum())
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for text in words for w in text),
                             np.uint64, n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * power_table(BASE, n), out=self.sums[1:])
        self.owner = np.repeat(np.arange(len(texts)), self.sizes)
        self.place = np.arange(n) - self.begins[self.owner]

    def windows(self, size: int) -> np.ndarray:
        """First words of all windows of ``size`` words, each within one text."""
        return np.nonzero(self.place + size <= self.sizes[self.owner])[0]

    def hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        return mix((self.sums[starts + size] - self.sums[starts])
                   * power_table(INVERSE, len(self.sums))[starts])

    def around(self, hits: list[list[int] | None]) -> np.ndarray:
        """First words of the windows whose first whole block is among each text's ``hits``."""
        hit = np.zeros(len(self.place) + BLOCK, bool)
        for begin, blocks in zip(self.begins.tolist(), hits):
            if blocks:
                hit[begin + np.array(blocks)] = True
        starts = self.windows(WINDOW)
        return starts[hit[starts + -self.place[starts] % BLOCK]]


def parts(texts: Slice, keys: list[tuple], starts: np.ndarray, size: int, asking: np.ndarray,
          bins: int, answer_known: bool) -> Iterator[tuple]:
    """``PART`` rows for the windows at ``starts``, of which ``asking`` have questions.

    Windows that the slice holds more than once need no question. With
    ``answer_known`` their places are sent on as answered.
    """
    hashes = texts.hashes(starts, size)
    order = np.argsort(hashes)
    hashes, starts, asking = hashes[order], starts[order], asking[order]
    first = np.nonzero(np.diff(hashes, prepend=~hashes[:1]))[0]
    count = np.diff(first, append=len(hashes))
    alone = np.repeat(count == 1, count)
    head = np.zeros(len(hashes), bool)
    head[first] = True
    ids, versions = (np.array(k, np.int64) for k in zip(*keys))
    values = hashes.astype(np.uint32).view(np.int32) if size == BLOCK else hashes.view(np.int64)

    def questions(rows):
        rows = rows[np.argsort(starts[rows])]
        owners, asks = np.unique(texts.owner[starts[rows]], return_counts=True)
        return ids[owners], versions[owners], asks, texts.place[starts[rows]], values[rows]

    bin_of = ((hashes >> np.uint64(40)) * np.uint64(bins) >> np.uint64(24)).astype(np.int64)
    edges = np.searchsorted(bin_of, np.arange(bins + 1)).tolist()
    for b in np.unique(bin_of).tolist():
        here = slice(edges[b], edges[b + 1])
        yield (b, values[here][alone[here] & ~asking[here]], values[here][head[here] & ~alone[here]],
               *questions(edges[b] + np.nonzero(alone[here] & asking[here])[0]))
    known = np.nonzero(asking & ~alone)[0]
    if answer_known and len(known):
        yield (int(starts[known[0]] + ids[0]) % bins, [], [], *questions(known)[:4], None)


def answers(part_rows: DataFrame, repeated: bool) -> DataFrame:
    """Per row key, the places whose hash occurs elsewhere, or (not ``repeated``) nowhere else."""
    fields = StructType.fromDDL(ANSWER)
    arrow = to_arrow_schema(fields)

    def answer(table: pa.Table) -> pa.Table:
        def values(rows, name):
            return rows[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)

        def places(rows):
            """Id, version and word number of every question."""
            asks = values(rows, "asks")
            return [np.repeat(values(rows, key), asks) for key in KEY] + [values(rows, "at")]

        asked = values(table, "asked")
        once = np.sort(np.concatenate([values(table, "once"), asked]))
        several = np.union1d(once[1:][once[1:] == once[:-1]], values(table, "often"))
        chosen = np.isin(asked, several) == repeated
        questions = places(table.filter(table["asked"].is_valid()))
        answered = places(table.filter(table["asked"].is_null()))
        return pa.Table.from_arrays([pa.array(np.concatenate([known, found[chosen]]), f.type)
                                     for known, found, f in zip(answered, questions, arrow)],
                                    schema=arrow)

    found = part_rows.groupBy("bin").applyInArrow(answer, fields)
    return found.groupBy(*KEY).agg(F.collect_list("at").alias("at"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_words, n_removed and the text that is left.

    ``kept`` holds the remaining words joined by one space.
    """
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"),
                       F.xxhash64("doc_id", "text").alias("version"))
    chars = rows.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    bins = 1 + chars // BIN_CHARS

    def start_probing():
        def probe(rows):
            texts = Slice([text for text, *_ in rows])
            starts = texts.windows(BLOCK)
            if len(starts):
                yield from parts(texts, [key for _, *key in rows], starts, BLOCK,
                                 texts.place[starts] % BLOCK == 0, bins, True)
        return probe

    def start_extending():
        def extend(rows):
            texts = Slice([text for _, text, *_ in rows])
            starts = texts.around([hits for *_, hits in rows])
            if len(starts):
                yield from parts(texts, [key for _, _, *key, _ in rows], starts, WINDOW,
                                 np.ones(len(starts), bool), bins, False)
        return extend

    def start_removing():
        def remove(rows):
            texts = Slice([text if hits else None for _, text, _, _, hits, _ in rows])
            change = np.zeros(len(texts.place) + 1, np.int64)
            starts = texts.around([hits for *_, hits, _ in rows])
            change[starts] = 1
            for begin, (*_, unique) in zip(texts.begins.tolist(), rows):
                if unique:
                    change[begin + np.array(unique)] = 0
            starts = np.nonzero(change)[0]
            np.add.at(change, starts + WINDOW, -1)
            gone = np.cumsum(change) > 0
            for begin, (doc_id, text, _, _, hits, _) in zip(texts.begins.tolist(), rows):
                words = (text or "").encode().split()
                kept = words
                if hits:
                    left = np.nonzero(~gone[begin:begin + len(words)])[0]
                    kept = [words[i] for i in left.tolist()]
                yield doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()
        return remove

    probed = map_slices(rows.select("text", *KEY), start_probing, PART.format("int"), SLICE_ROWS)
    hits = stored(answers(probed, True), "repeated-blocks")
    marked = rows.join(hits.withColumnRenamed("at", "hits").hint("merge"), KEY, "left").select(
        "doc_id", "text", *KEY, "hits")
    extended = map_slices(marked.filter("hits is not null"), start_extending, PART.format("long"),
                          SLICE_ROWS)
    unique = answers(extended, False).withColumnRenamed("at", "unique")
    return map_slices(
        marked.join(unique.hint("merge"), KEY, "left").select(*marked.columns, "unique"),
        start_removing, "doc_id long, n_words long, n_removed long, kept string", SLICE_ROWS)


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    left = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
