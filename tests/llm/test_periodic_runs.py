"""Periodic runs against brute force."""

import hashlib
import random

from panelspark.llm import periodic_runs


def runs_by_brute_force(words):
    """(start, length, period): every stretch with each period, the smallest period kept."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping_words(rng):
    """Made-up text: short and long loops, also loops inside loops."""
    words = []
    for _ in range(rng.randint(0, 5)):
        unit = [rng.choice("abcdefghijklmnop"[:rng.choice([2, 3, 16])])
                for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 21, 34, 60]))]
        if len(unit) > 4 and rng.random() < 0.4:
            unit = unit[:2] * (len(unit) // 3) + unit[:3]
        words += unit * rng.choice([1, 2, 3, 4, 5, 9]) + unit[:rng.randrange(len(unit))]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(11)
    for _ in range(150):
        texts = [looping_words(rng) for _ in range(rng.randint(1, 5))]
        got = periodic_runs.runs_of_texts([[w.encode() for w in t] for t in texts])
        assert got == [runs_by_brute_force(t) for t in texts]


def test_strongest_run_compares_exact_ratios():
    assert periodic_runs.strongest([(0, 9, 2), (20, 13, 3), (40, 18, 4), (70, 45, 10)]) == (0, 9, 2)
    assert periodic_runs.strongest([(0, 9, 2), (20, 14, 3), (40, 28, 6)]) == (20, 14, 3)


def test_report_of_odd_rows(spark, no_docs):
    """Null, blank and repeated rows, a no-break space inside a word, extra columns."""
    loop = "x y\u00a0z \t x y\u00a0z\nx  y\u00a0z x y\u00a0z x"
    rows = [(1, loop, 5, 1), (1, loop, 5, 1), (2, None, 0, 0), (3, " \n", 0, 0), (None, "a " * 7, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, runs int")
    got = sorted((r.asDict() for r in periodic_runs.run_report(docs).collect()),
                 key=lambda r: (r["doc_id"] is None, r["doc_id"]))

    def row(doc_id, runs, kept):
        best = runs[0] if runs else (None, None, None)
        text = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        return {"doc_id": doc_id, "n_runs": len(runs), "start": best[0], "length": best[1],
                "period": best[2], "exponent_milli": runs and 1000 * best[1] // best[2] or None,
                "runs_sha256": hashlib.sha256(text.encode()).hexdigest(),
                "collapsed_sha256": hashlib.sha256(kept.encode()).hexdigest()}

    looped = row(1, [(0, 9, 2)], "x y\u00a0z")
    assert got == [looped, looped, row(2, [], ""), row(3, [], ""), row(None, [(0, 7, 1)], "a")]
    assert periodic_runs.run_report(no_docs).count() == 0
