"""Removal of every 100-byte string that occurs earlier in the corpus.

The texts are taken as UTF-8 bytes and matches never cross documents. Suffixes
are sorted and extended backwards, as on a Burrows-Wheeler transform, but only
those that can matter take part:

1. Every window of ``MIN_LENGTH`` bytes names an anchor, the smallest hash among
   the ``GRAM`` byte strings in it. Equal windows name equal anchors at the same
   distance, so windows whose anchor occurs once in the corpus are unique.
2. The suffixes that start at a repeated anchor are brought together and sorted;
   the lengths that neighbours have in common follow from the order.
3. Intervals of suffixes are extended backwards breadth first, one preceding
   byte a step. Each step splits an interval by that byte and asks for one byte
   less to the right, so what its members share always has the minimum length;
   nothing longer is ever derived. Members of an interval are equal windows, and
   all but the earliest of them are removed.

Anchors with more occurrences than a task should hold are settled window by
window with an aggregation instead. "Earlier" means a smaller ``doc_id``, or an
earlier start in the same document. All windows are judged on the input. A null
text counts as empty. Rows with equal id and text count as one document; other
rows that share an id are ordered by a hash of their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelspark.llm.byte_hash import slice_hashes
from panelspark.llm.rows import SLICE_ROWS, map_rows, read_table, stored

MIN_LENGTH = 100
GRAM = 37
GRAMS = MIN_LENGTH - GRAM + 1  # in one window; a power of two
#: Occurrences of an anchor beyond which its windows are settled one by one: a task
#: needs some 400 bytes for each, so this bounds an anchor to about 100 MB.
HOT_ANCHOR = 250_000
#: Suffixes that a task sorts and extends at once, completed to whole anchors.
BATCH_SUFFIXES = 100_000
#: Bytes of a text handled at once; also the places that fit beside a hash.
PIECE = 1 << 22
PLACE_BITS = np.uint64(24)
PLACE_MASK = np.uint64((1 << 24) - 1)

DOCUMENT = "doc_id long, version long"
RANGE = f"{DOCUMENT}, first long, last long"


def anchor_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: (anchor hash, packed place and windows).

    The windows begin at most ``GRAMS`` - 1 bytes before their anchor, so one number
    holds its place and the distances to the first and the last of them.
    """
    out = []
    for low in range(0, len(data) - MIN_LENGTH + 1, PIECE):
        piece = data[low:low + PIECE + MIN_LENGTH - 1]
        at = np.arange(len(piece) - GRAM + 1)
        hashes = slice_hashes(piece, at, at + GRAM)
        least = (hashes & ~PLACE_MASK) | at.astype(np.uint64)
        step = 1
        while step < GRAMS:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        place = (least & PLACE_MASK).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        at = place[first]
        out.append((hashes[at].view(np.int64),
                    ((at + low) * GRAMS + at - first) * GRAMS + at - last))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.empty(0, np.int64),) * 2


def unpacked(run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, first window, last window) of packed runs."""
    place = run // GRAMS ** 2
    return place, place - run // GRAMS % GRAMS, place - run % GRAMS


def all_anchors(docs: DataFrame) -> DataFrame:
    """(document, anchor, packed run) of every run in every text."""
    names = ["anchor", "run"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                found = [anchor_runs(np.frombuffer(t.as_buffer(), np.uint8))
                         if t.is_valid and len(t.as_buffer()) else anchor_runs(np.empty(0, np.uint8))
                         for t in part.column("text")]
                row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(row), part.column("version").take(row),
                     *(pa.array(np.concatenate(c)) for c in zip(*found))],
                    ["doc_id", "version", *names])

    return docs.mapInArrow(run, f"{DOCUMENT}, {', '.join(n + ' long' for n in names)}")


def cut_contexts(joined: DataFrame) -> DataFrame:
    """The bytes that the windows of each run cover, for anchors that are not hot."""
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "version", "anchor", "run")]
                       + [("context", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                runs = part.column("runs")
                row = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
                anchor, run, hot = (c.to_numpy(zero_copy_only=False) for c in runs.flatten().flatten())
                cold = ~hot.astype(bool)
                row, anchor, run = row[cold], anchor[cold], run[cold]
                _, first, last = unpacked(run)
                texts = [t.as_buffer().to_pybytes() for t in part.column("text")]
                contexts = [texts[i][a:b] for i, a, b in zip(
                    row.tolist(), first.tolist(), (last + MIN_LENGTH).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), part.column("version").take(pa.array(row)),
                     pa.array(anchor), pa.array(run), pa.array(contexts, pa.binary())], schema=schema)

    return joined.mapInArrow(cut, f"{DOCUMENT}, anchor long, run long, context binary")


def later_windows(anchor: np.ndarray, order: np.ndarray, text: np.ndarray, start: np.ndarray,
                  left: np.ndarray, nearest: np.ndarray) -> np.ndarray:
    """Which windows repeat an earlier one: a row per suffix, a column per distance.

    ``text`` holds all contexts, and suffix i starts at ``start[i]``. Its windows
    begin ``nearest[i]`` to ``left[i]`` bytes before. ``order`` ranks the suffixes
    by document and place.
    """
    n = len(anchor)
    text = np.concatenate([text, np.zeros(MIN_LENGTH, np.uint8)])
    right = sliding_window_view(text, MIN_LENGTH)[start]
    right[np.arange(MIN_LENGTH) >= (MIN_LENGTH - nearest)[:, None]] = 0
    by = np.lexsort((np.ascontiguousarray(right).view(f"V{MIN_LENGTH}").ravel().view(
        f"S{MIN_LENGTH}"), anchor))
    sorted_right = right[by]
    differs = sorted_right[1:] != sorted_right[:-1]
    common = np.where(differs.any(1), differs.argmax(1), MIN_LENGTH)
    common[anchor[by][1:] != anchor[by][:-1]] = -1
    later = np.zeros((n, GRAMS), bool)
    same_left = np.zeros(n, np.int64)  # interval by the bytes that precede the suffix
    alive = np.arange(n)
    for distance in range(GRAMS):
        if distance:
            alive = alive[left[alive] >= distance]
            if not len(alive):
                break
            key = same_left[alive] * 256 + text[start[alive] - distance]
            same_left[alive] = np.unique(key, return_inverse=True)[1]
        interval = np.empty(n, np.int64)
        interval[by] = np.concatenate([[0], np.cumsum(common < MIN_LENGTH - distance)])
        here = alive[nearest[alive] <= distance]
        if len(here) < 2:
            continue
        key = interval[here] * n + same_left[here]
        ranked = np.lexsort((order[here], key))
        place = order[here][ranked]
        starts = np.flatnonzero(np.diff(key[ranked], prepend=-1))
        earliest = np.repeat(place[starts], np.diff(np.append(starts, len(ranked))))
        later[here[ranked[place > earliest]], distance] = True
    return later


def extend_suffixes(contexts: DataFrame) -> DataFrame:
    """Ranges of windows that repeat an earlier one, from contexts sorted by anchor."""
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "version", "first", "last")])

    def settle(table: pa.Table) -> pa.RecordBatch:
        col = {c: table.column(c).to_numpy() for c in table.column_names if c != "context"}
        col["place"], first, last = unpacked(col["run"])
        data = table.column("context").combine_chunks()
        data = data.chunk(0) if isinstance(data, pa.ChunkedArray) else data
        lengths = np.array([len(x.as_buffer()) for x in data])
        text = np.frombuffer(b"".join(x.as_buffer() for x in data), np.uint8)
        order = np.zeros(len(lengths), np.int64)  # repeated rows share a rank
        names = [col["place"], col["version"], col["doc_id"]]
        by = np.lexsort(names)
        order[by[1:]] = np.cumsum(np.any([np.diff(c[by]) != 0 for c in names], axis=0))
        left, nearest = col["place"] - first, col["place"] - last
        later = later_windows(col["anchor"], order, text, np.cumsum(lengths) - lengths + left,
                              left, nearest)
        row, distance = np.nonzero(later)
        starts = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(distance, prepend=-9) != 1))
        ends = np.append(starts[1:], len(row)) - 1
        owner = row[starts] if len(row) else row
        if not len(row):
            ends = starts = row
        place = col["place"][owner]
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (col["doc_id"][owner], col["version"][owner],
                                   place - distance[ends], place - distance[starts])], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= BATCH_SUFFIXES:
                table = pa.Table.from_batches(waiting)
                anchor = table.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))  # the last one may go on
                if whole:
                    yield settle(table.slice(0, whole))
                waiting = table.slice(whole).combine_chunks().to_batches()
        if waiting:
            yield settle(pa.Table.from_batches(waiting))

    return contexts.mapInArrow(run, RANGE)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(document, first, last): ranges of window starts that occur earlier."""
    occurrences = F.count("*").over(Window.partitionBy("anchor"))
    repeated = stored(all_anchors(docs).withColumn("n", occurrences).filter("n > 1"),
                      "repeated-anchors")
    runs = repeated.groupBy("doc_id", "version").agg(F.collect_list(F.struct(
        "anchor", "run", (F.col("n") > HOT_ANCHOR).alias("hot"))).alias("runs"))
    joined = docs.join(runs, ["doc_id", "version"]).select("doc_id", "version", "text", "runs")

    def start_windows():
        def hashes(doc_id, version, text, runs):
            data = np.frombuffer(text.encode(), np.uint8)
            for r in runs:
                if r["hot"]:
                    _, low, high = unpacked(r["run"])
                    at = np.arange(low, high + 1)
                    for place, value in zip(at.tolist(), slice_hashes(
                            data, at, at + MIN_LENGTH).view(np.int64).tolist()):
                        yield doc_id, version, place, value
        return hashes

    found = extend_suffixes(cut_contexts(joined).repartition("anchor").sortWithinPartitions("anchor"))
    if repeated.filter(F.col("n") > HOT_ANCHOR).take(1):
        # Earliest places are combined before they are shuffled, and Spark splits the
        # rows of a frequent window in the join, so no task gets all of them.
        windows = stored(map_rows(joined.filter("exists(runs, r -> r.hot)"), start_windows,
                                  f"{DOCUMENT}, place long, window long"), "frequent-windows")
        here = F.struct("doc_id", "version", "place")
        first = windows.groupBy("window").agg(F.min(here).alias("earliest"))
        found = found.union(windows.join(first, "window").filter(here != F.col("earliest")).select(
            "doc_id", "version", F.col("place").alias("first"), F.col("place").alias("last")))
    return found


def removed_spans(ranges: list) -> list[tuple[int, int]]:
    """Maximal runs of bytes that windows starting in ``ranges`` cover."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in ranges):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], last + MIN_LENGTH))
        else:
            spans.append((first, last + MIN_LENGTH))
    return spans


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: sizes, removed spans and a digest of what is left."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text"))
    found = repeated_windows(docs.filter(F.octet_length("text") >= MIN_LENGTH))
    ranges = stored(found.groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("first", "last")).alias("ranges")), "repeated-windows")

    def start():
        def keep(doc_id, text, ranges):
            raw = text.encode()
            spans = removed_spans(ranges or [])
            kept, at = hashlib.sha256(), 0
            for low, high in spans:
                kept.update(raw[at:low])
                at = high
            kept.update(raw[at:])
            yield (doc_id, len(raw), sum(b - a for a, b in spans), len(spans), kept.hexdigest(),
                   [{"start": a, "end": b} for a, b in spans])
        return keep

    rows = docs.join(ranges, ["doc_id", "version"], "left")
    return map_rows(rows.select("doc_id", "text", "ranges"), start,
                    "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string,"
                    " spans array<struct<start: long, end: long>>")


def remove_repeated_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_repeated_strings(read_table(spark, data_dir, "documents"))
