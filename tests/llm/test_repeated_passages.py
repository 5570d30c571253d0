"""Repeated passages against counting every window."""

import random
from collections import Counter

from panelspark.llm import repeated_passages
from panelspark.llm.repeated_passages import remove_repeated_passages


def left_by_brute_force(texts):
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - 34):
            if count[tuple(w[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
        out.append((len(w), len(gone), kept))
    return out


def made_up_texts(rng):
    """Random words with passages around the minimum length, loops, copies and odd texts."""
    def prose(n):
        return [rng.choice("abcdefgh") + rng.choice("ijklmnop") for _ in range(n)]
    passages = [prose(n) for n in (17, 18, 34, 35, 36, 53, 80)]
    texts = []
    for _ in range(120):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += prose(rng.randint(0, 30)) + rng.choice(passages)[rng.choice([0, 0, 1, 3]):]
        texts.append(" ".join(words))
    copy = " ".join(prose(60))
    return texts + ["loop " * 40, "loop " * 35, "x y z " * 30, None, "", " \n\t", copy, copy]


def test_removed_words_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BIN_CHARS", 5000)
    monkeypatch.setattr(repeated_passages, "SLICE_ROWS", 7)
    texts = made_up_texts(random.Random(12))
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, hits string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept)
           for r in remove_repeated_passages(docs).collect()}
    assert [got[i] for i in range(len(texts))] == left_by_brute_force(texts)


def test_repeated_rows_and_ids(spark, no_docs):
    """Copies of a row lose everything; rows that share an id or have none stand alone."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (1, a), (1, b), (None, c), (None, None), (0, "short " + c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept)
                 for r in remove_repeated_passages(docs).collect())
    assert got == sorted([("1", 40, 40, ""), ("1", 40, 40, ""), ("1", 40, 0, b), ("None", 40, 40, ""),
                          ("None", 0, 0, ""), ("0", 41, 40, "short")])
    assert remove_repeated_passages(no_docs).count() == 0
