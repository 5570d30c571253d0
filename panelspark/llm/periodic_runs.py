"""Stretches of a text that repeat with a fixed period, such as looping model output.

A run is a stretch of words with smallest period q (words q apart are equal) that is
at least ``MIN_PERIODS`` periods and ``MIN_WORDS`` words long and cannot be extended.

Candidates come from string synchronising sets. At scale t, a position is selected if
the smallest hash among the t-word windows that start at it or up to t words later is
that of the first or the last of them. Equal surroundings of 2t words select equally,
so a run with a period from 2t to 4t holds selected positions one period apart with
equal surroundings, and few others need to be compared. Inside stretches with a period
up to t/3 every window would tie, so their windows are never selected; these short
periods were found at smaller scales. Periods of one to three words are compared
directly.

Words are runs of characters other than space and the ASCII controls tab to carriage
return. A null or empty text has no words and no runs. Every row is judged alone, so
repeated rows give equal results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.byte_hash import mix
from panelspark.llm.rows import map_slices

MIN_PERIODS = 4
MIN_WORDS = 6
#: Runs of this many periods are kept while searching: they mark the windows that larger
#: scales leave out.
SEARCHED_PERIODS = 3
DIRECT_PERIODS = (1, 2, 3)
UNSELECTED = np.uint64(0xFFFFFFFFFFFFFFFF)


def direct_runs(words: np.ndarray, period: int) -> np.ndarray:
    """(start, end, period) of every stretch with the given period."""
    same = np.zeros(max(0, len(words) - period) + 2, np.int8)
    same[1:-1] = words[period:] == words[:-period]
    edges = np.diff(same)
    starts, ends = np.nonzero(edges == 1)[0], np.nonzero(edges == -1)[0] + period
    long = ends - starts >= SEARCHED_PERIODS * period
    return np.stack([starts[long], ends[long], np.full(long.sum(), period)], axis=1)


def window_ids(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of all windows of 1, 2, 4, ... words, up to ``longest``."""
    levels = [mix(words)]
    while 2 << (len(levels) - 1) <= min(longest, len(words)):
        half, last = 1 << (len(levels) - 1), levels[-1]
        levels.append(mix(last[:-half] * np.uint64(0x9E3779B97F4A7C15) + last[half:]))
    return levels


def periodic_windows(runs: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which windows of ``size`` words lie inside a run with a period up to size / 3."""
    inside = runs[(3 * runs[:, 2] <= size) & (runs[:, 1] - runs[:, 0] >= size)]
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, inside[:, 0], 1)
    np.add.at(change, inside[:, 1] - size + 1, -1)
    return np.cumsum(change)[:n] > 0


def selected(ids: np.ndarray, scale: int, left_out: np.ndarray) -> np.ndarray:
    """The synchronising set at ``scale``, given the hashes of its windows."""
    ids = np.where(left_out, UNSELECTED, ids)
    low, width = ids, 1
    while 2 * width <= scale + 1:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    rest = scale + 1 - width
    low = np.minimum(low[:-rest], low[rest:]) if rest else low
    return np.nonzero((low != UNSELECTED) & ((low == ids[:-scale]) | (low == ids[scale:])))[0]


def proposals(at: np.ndarray, surroundings: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of selected pairs with equal surroundings, 2 to 4 scales apart."""
    order = np.argsort(surroundings, kind="stable")
    at, surroundings = at[order], surroundings[order]
    starts, periods = [], []
    for step in range(1, len(at)):
        near = ((surroundings[step:] == surroundings[:-step])
                & (at[step:] - at[:-step] < 4 * scale))
        if not near.any():
            break
        start, apart = at[:-step][near], (at[step:] - at[:-step])[near]
        starts.append(start[apart >= 2 * scale])
        periods.append(apart[apart >= 2 * scale])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *starts]), np.concatenate([none, *periods])


def extended(levels: list[np.ndarray], start: np.ndarray, period: np.ndarray) -> np.ndarray:
    """(start, end, period) of the longest stretches that keep ``period`` around ``start``."""
    n = len(levels[0])
    left, right = start.copy(), start.copy()
    steps = [len(levels) - 1, *range(len(levels) - 1, -1, -1)]
    for k in steps:
        ids, size = levels[k], 1 << k
        while True:  # only the largest window can fit more than once
            fits = right + period + size <= n
            here = np.where(fits, right, 0)
            same = fits & (ids[here] == ids[np.where(fits, right + period, 0)])
            right += same * size
            fits = left >= size
            here = np.where(fits, left - size, 0)
            back = fits & (ids[here] == ids[np.where(fits, left + period - size, 0)])
            left -= back * size
            if k < len(levels) - 1 or not (same.any() or back.any()):
                break
    return np.stack([left, right + period, period], axis=1)


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row per stretch, by start and end: that with the smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """(start, end, period) of every run among 64-bit word hashes, by start and period.

    ``longest`` bounds the length of a run; texts may follow each other in ``words``
    if a hash that occurs nowhere else stands between them.
    """
    runs = np.concatenate([direct_runs(words, p) for p in DIRECT_PERIODS])
    levels, k = window_ids(words, longest), 1
    while MIN_PERIODS * (2 << k) <= longest and k + 1 < len(levels):
        scale, ids = 1 << k, levels[k]
        at = selected(ids, scale, periodic_windows(runs, scale, len(ids)))
        start, period = proposals(at, levels[k + 1][at], scale)
        if len(start):
            found = extended(levels, start, period)
            found = found[found[:, 1] - found[:, 0] >= SEARCHED_PERIODS * found[:, 2]]
            runs = smallest_periods(np.concatenate([runs, found]))
        k += 1
    runs = smallest_periods(runs)
    length = runs[:, 1] - runs[:, 0]
    runs = runs[(length >= MIN_PERIODS * runs[:, 2]) & (length >= MIN_WORDS)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs of each text, given as words."""
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    words = np.zeros(int(sizes.sum()) + len(texts), np.uint64)
    for i, (begin, text) in enumerate(zip(begins, texts)):
        words[begin:begin + len(text)] = np.fromiter(map(hash, text), np.int64, len(text)).view(
            np.uint64)
        words[begin + len(text)] = mix(np.array([i], np.uint64) ^ UNSELECTED)[0]
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    runs = find_runs(words, int(sizes.max(initial=0)))
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    for i, (start, end, period) in zip(owner.tolist(), runs.tolist()):
        out[i].append((start - int(begins[i]), end - start, period))
    return out


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most periods; the first one, then that of the shorter period, on ties."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words left when each run keeps its first period only."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.nonzero(keep)[0].tolist()]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its runs and the text without their repeats.

    ``runs`` lists (start, length, period) in words by start and period, ``strongest``
    is the run with the most periods (null if there is none), and ``collapsed`` holds
    the kept words joined by one space.
    """

    def start():
        def search(rows):
            texts = [(text or "").encode().split() for _, text in rows]
            for (doc_id, _), words, runs in zip(rows, texts, runs_of_texts(texts)):
                yield (doc_id, [dict(zip(("start", "length", "period"), r)) for r in runs],
                       dict(zip(("start", "length", "period"), strongest(runs))) if runs else None,
                       b" ".join(without_repeats(words, runs)).decode())
        return search

    run = "struct<start: long, length: long, period: long>"
    return map_slices(docs.select("doc_id", "text"), start,
                      f"doc_id long, runs array<{run}>, strongest {run}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """``periodic_runs`` as one short row per document: its strongest run and two digests."""
    found = periodic_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                    r["period"].cast("string")), F.lit("\n")))
    best = F.col("strongest")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"),
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
