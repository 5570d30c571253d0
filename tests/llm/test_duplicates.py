"""Near duplicates, repeated strings and overlapping lines against brute force."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from panelspark.llm import line_overlap, ngram_join, repeated_strings, rows


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components_of_all_pairs(texts):
    sets = [(i, shingle_set(t)) for i, t in texts]
    group = {i: i for i, _ in texts}
    for _ in texts:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return sets, group


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets, group = components_of_all_pairs(texts)
    got = ngram_join.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted(
        (i, len(s), group[i] if s else i) for i, s in sets)


def test_links_between_groups_are_found(spark):
    """Made-up copies around the threshold: some are similar only to each other."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts, walk = [(0, " ".join(base))], base
    for i in range(1, 90):
        copy = list(walk if i % 3 == 0 else base)
        for at in rng.sample(range(5, 145, 10), rng.choice([2, 3, 4, 5])):
            copy[at] = rng.choice("xyz")
        if i % 3 == 0:
            walk = copy
        texts.append((i, " ".join(copy[:rng.choice([150, 150, 135])])))
    _, group = components_of_all_pairs(texts)
    assert 3 < len(set(group.values())) < 80
    got = ngram_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == group


def test_similar_sets_show_enough_common_shingles():
    """The worst case: what the sets don't share comes first in the order."""
    for shared in range(1, 400):
        sizes = [n for n in range(shared, 2 * shared) if 4 * shared >= 3 * n]
        for n in (sizes[0], sizes[-1]):
            common_shown = min(shared, ngram_join.prefix_length(n) - (n - shared))
            assert common_shown >= min(ngram_join.MIN_SHARED, -(-3 * n // 4))


def test_long_similar_sets_show_a_sixteenth_in_common(spark):
    """For every pair of sizes, with all differences first in the order."""
    sizes = [*range(1, 420), *range(420, 9000, 397)]
    needed = {r.n: r.needed for r in spark.createDataFrame([(n,) for n in sizes], "n long").select(
        "n", F.explode(F.sequence(F.lit(0), F.col("n"))).alias("needed")).filter(
            ngram_join.enough("needed")).groupBy("n").agg(F.min("needed").alias("needed")).collect()}
    assert all(needed[n] == n // 16 for n in sizes if n >= 13 * 16)
    for a in sizes:
        for b in (b for b in sizes if a <= b and 3 * b <= 4 * a):
            shared = -(-3 * (a + b) // 7)
            shown = min(shared, *(ngram_join.prefix_length(n) - (n - shared) for n in (a, b)))
            assert shown >= max(needed[a], needed[b])


def test_long_texts_that_quote_one_passage_are_no_candidates(spark):
    """A tenth in common is more than thirteen shown shingles, but never enough."""
    quote = " ".join(f"q{i}" for i in range(200))
    texts = [(i, quote + "".join(f" w{i}-{j}" for j in range(1800))) for i in range(4)]
    found = ngram_join.profiles(spark.createDataFrame(texts, "doc_id long, text string")).withColumn(
        "node", F.col("doc_id"))
    assert ngram_join.candidates(found, found.select("node", "prefix")).count() == 0


def test_steps_leave_no_shuffle_files(spark, docs):
    """Many steps need disk for one of them at a time."""
    def files():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    before, setting = files(), spark.conf.get(rows.DROP_SHUFFLES)
    rows.stored(docs.repartition(5, "doc_id"), "rows")
    until = time.time() + 5
    while files() - before and time.time() < until:
        time.sleep(0.1)
    assert not files() - before
    assert spark.conf.get(rows.DROP_SHUFFLES) == setting


def test_one_of_each_group_stays(docs):
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 1 in ids and not {2, 3, 7} & set(ids) and ids.count(10) == 1


def removed_by_brute_force(texts):
    seen, out = set(), {}
    for i, text in sorted({(i, t or "") for i, t in texts}):
        raw = text.encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(raw[at:at + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[i, len(raw)] = (sum(gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("hot", [1, repeated_strings.HOT_ANCHOR])
def test_repeated_strings_equal_brute_force(docs, texts, monkeypatch, hot):
    monkeypatch.setattr(repeated_strings, "HOT_ANCHOR", hot)
    expected = removed_by_brute_force(texts)
    got = repeated_strings.remove_repeated_strings(docs).collect()
    assert len(got) == len(texts)
    assert {(r.doc_id, r.n_bytes): (r.n_removed, r.kept_sha256) for r in got} == expected


def test_overlapping_lines_leave_the_later_document(docs, texts):
    got = {(r.doc_id, r.lines_removed): r.text for r in line_overlap.remove_overlaps(docs).collect()}
    first = dict(texts[:8])
    assert got[1, 0] == first[1] and got[2, 1] == "" and got[4, 0] is None
    assert got[8, 0] == first[8]
    assert got[9, 4].startswith("start ") and "\n" not in got[9, 4]


def lines_left(spark, documents):
    """Lines that stay in each document, ids by position; a line is given by its number."""
    texts = [(i, "\n".join(lines)) for i, lines in enumerate(documents)]
    rows = line_overlap.remove_overlaps(
        spark.createDataFrame(texts, "doc_id long, text string")).collect()
    return {r.doc_id: r.text.split("\n") if r.text else [] for r in rows}


def held_by_earlier(documents, i):
    """Lines of document ``i`` in runs of 100 characters that an earlier document holds."""
    b, gone = documents[i], set()
    for a in documents[:i]:
        for x in range(len(a)):
            for y in range(len(b)):
                n = 0
                while x + n < len(a) and y + n < len(b) and a[x + n] == b[y + n]:
                    n += 1
                if sum(map(len, b[y:y + n])) >= 100:
                    gone.update(range(y, y + n))
    return gone


def test_shared_passages_equal_brute_force(spark):
    rng = random.Random(3)
    lines = ["", "a" * 5, "b" * 30, "c" * 45, "d" * 60, "e" * 99, "f" * 100, "g" * 130]
    documents = [[f"{i} starts"] + [rng.choice(lines) for _ in range(rng.randint(1, 14))] + ["end"]
                 for i in range(60)]
    left = lines_left(spark, documents)
    for i, document in enumerate(documents):
        gone = held_by_earlier(documents, i)
        assert left[i] == [x for j, x in enumerate(document) if j not in gone]


def test_common_passages_leave_all_later_documents(spark):
    """The first holder has the notice twice, or only a part of a passage of short lines."""
    notice, (x, y, z) = "notice " * 20, (c * 40 for c in "xyz")
    documents = [[notice, "top", notice], [x, y, "one"], ["two", y, z]]
    documents += [[f"{i} a", notice, f"{i} b", x, y, z, f"{i} c"] for i in range(20)]
    left = lines_left(spark, documents)
    assert left[0] == documents[0] and left[3] == ["0 a", "0 b", x, y, z, "0 c"]
    assert all(left[i + 3] == [f"{i} a", f"{i} b", f"{i} c"] for i in range(1, 20))


def test_passages_around_and_repeated_in_a_document_leave(spark):
    """Equal passages before and after a shared line, and one quoted twice among new lines."""
    p, x = "passage " * 15, "x" * 120
    documents = [[p, "u1", x, "u2", p], [p, "v1", x, "v2", p], ["w1", p, "w2", p, "w3"]]
    assert lines_left(spark, documents) == {0: documents[0], 1: ["v1", "v2"], 2: ["w1", "w2", "w3"]}


def test_alignment_pairs_lines_in_order():
    """Patience diff keeps the longest series in order; moved and unequal lines stay out."""
    a, b = [1, 2, 3, 7, 4, 5, 6, 7], [9, 4, 1, 2, 3, 8, 5, 6, 7]
    assert line_overlap.aligned_runs(a, b) == [(2, 5), (6, 9)]
    assert line_overlap.aligned_runs([1, 1, 2], [2, 2]) == [(1, 2)]
    assert line_overlap.aligned_runs([], [1]) == line_overlap.aligned_runs([1, 1, 3], [2, 1, 1, 2]) == []
    rng = random.Random(8)
    for _ in range(200):
        a, b = ([rng.randrange(12) for _ in range(rng.randint(0, 15))] for _ in range(2))
        runs = line_overlap.aligned_runs(a, b)
        text = "," + ",".join(map(str, a)) + ","
        assert all(f",{','.join(map(str, b[i:j]))}," in text for i, j in runs)
        assert all(j <= k for (_, j), (k, _) in zip(runs, runs[1:]))


def test_columns_with_names_used_inside(spark):
    rows = [(i, "same line " * 12, 7, "c", 1, 2) for i in range(2)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lines_removed int, cut string, version int, row int")
    got = {r.doc_id: r for r in line_overlap.remove_overlaps(docs, "deleted").collect()}
    assert got[0].deleted == 0 and tuple(got[1]) == (1, "", 7, "c", 1, 2, 1)
    got = {r.doc_id: r.lines_removed for r in line_overlap.remove_overlaps(docs).collect()}
    assert got == {0: 0, 1: 1}


def test_only_equal_lines_leave(spark):
    """Whole lines compare, without the spaces around them."""
    a, b = ([str(n) * 40 for n in lines] for lines in ([1, 2, 3, 9, 4, 5, 9], [7, 1, 2, 3, 8, 9, 4, 5]))
    spaced = [f" {line}  " for line in b]
    assert lines_left(spark, [a, b, spaced]) == {0: a, 1: ["7" * 40, "8" * 40], 2: []}


def test_empty_tables(no_docs):
    assert ngram_join.near_duplicates(no_docs).count() == 0
    assert repeated_strings.remove_repeated_strings(no_docs).count() == 0
    assert line_overlap.remove_overlaps(no_docs).count() == 0
