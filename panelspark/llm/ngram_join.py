"""Near-duplicate groups: documents whose five-word shingle sets have Jaccard >= 0.75.

1. Equal sets become one node, however many documents share them.
2. Each node shows an extended prefix: the first shingles of its set in one fixed
   order, a quarter of them and some more: a sixteenth, at least ``MIN_SHARED``.
   At most a quarter of a set can be missing in a similar one, so two similar sets
   show at least those further ones in common. Nodes with fewer shingles that
   anyone else shows are done, also long texts that only quote a known passage.
3. For the others the whole sets are compared. Shingles that occur in one set
   only cannot be shared, so a node with over a quarter of them has no partner,
   and the rest bounds the overlap of every pair. Later steps read only the sets
   of nodes that pass.
4. Index: a shingle shown by few nodes is a key by itself; one of a frequent
   class is a key only together with the shingle that follows it, so passages
   that many documents quote do not bring together all who quote them.
5. Under each key all nodes are checked against the one with the smallest share
   of shingles of its own, usually the original of a group of copies. What this
   links is one component, so afterwards only pairs from different components
   remain to be checked: of nodes that show as many shingles as in step 2 which
   are also shown in another component.
6. Those are found by their prefixes: the rarest shingles of each set, so many that
   two similar sets must share one. A group of near copies thus costs about its
   size, not its square, and no link between components is missed.

Every check counts the exact intersection of the two sets. Words are runs of
characters other than space and the controls tab to carriage return, A-Z in
lower case. A text of fewer than five words is one shingle; a null or empty text
has none and links to nothing. Rows that share an id count as one document,
but a row without words never leaves its own id.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.byte_hash import mix, slice_hashes
from panelspark.llm.components import components
from panelspark.llm.rows import map_rows, read_table, stored

SHINGLE_WORDS = 5
MIN_SHARED = 13
#: Nodes per shingle from which a shingle belongs to the frequent class.
FREQUENT = 50
PIECE_BYTES = 1 << 20

FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def word_hashes(text: str) -> np.ndarray:
    """One hash per word; long texts are taken in pieces cut between words."""
    raw = text.encode().translate(FOLD)
    found, at = [np.empty(0, np.uint64)], 0
    while at < len(raw):
        end = len(raw)
        if end - at > PIECE_BYTES:
            end = raw.find(b" ", at + PIECE_BYTES)
            end = len(raw) if end < 0 else end
        data = np.frombuffer(raw, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(data != 32, prepend=False, append=False))
        found.append(slice_hashes(data, edges[::2], edges[1::2]))
        at = end
    return np.concatenate(found)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    words = word_hashes(text or "")
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return words
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total += words[i:len(words) - width + 1 + i] * PLACES[i]
    return np.unique(mix(total))


def prefix_length(n: int) -> int:
    """Shingles shown by a set of ``n``: what a similar set may lack, and those surely in common."""
    return n // 4 + max(MIN_SHARED, n // 16)


def enough(shared: str) -> F.Column:
    """Whether so many of the shown shingles allow a partner for a set of size ``n``."""
    return F.col(shared) >= F.least(F.greatest(F.lit(MIN_SHARED), F.floor(F.col("n") / 16)),
                                    F.ceil(0.75 * F.col("n")))


def similar(a: str, b: str, shared) -> F.Column:
    """100 * intersection >= 75 * union, for set sizes ``n_a`` and ``n_b``."""
    return 7 * shared >= 3 * (F.col(f"n_{a}") + F.col(f"n_{b}"))


def profiles(docs: DataFrame) -> DataFrame:
    def start():
        def profile(doc_id, text):
            found = shingles(text)
            digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
            yield doc_id, len(found), digest, found[:prefix_length(len(found))].view(np.int64).tolist()
        return profile

    return map_rows(docs.select("doc_id", "text"), start,
                    "doc_id long, n long, digest binary, prefix array<long>")


def in_several(rows: DataFrame, key: str, count: str) -> DataFrame:
    """Rows whose ``key`` occurs more than once, with its ``count``; the rows are sent once."""
    return rows.withColumn(count, F.count("*").over(Window.partitionBy(key))).filter(F.col(count) > 1)


def candidates(classes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """(node, n) of the nodes that may have partners."""
    shown = prefixes.select("node", F.explode("prefix").alias("shingle"))
    return (in_several(shown, "shingle", "nodes").groupBy("node").agg(F.count("*").alias("shared"))
            .join(classes.select("node", "n"), "node").filter(enough("shared")).select("node", "n"))


def whole_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, n, shown, shingles) for the listed nodes; the first ``shown`` are the prefix."""
    def start():
        def whole(node, n, text):
            found = shingles(text)
            if len(found) == n:
                yield node, n, prefix_length(n), found.view(np.int64).tolist()
        return whole

    texts = docs.select(F.col("doc_id").alias("node"), "text").join(nodes.hint("merge"), "node")
    return map_rows(texts.select("node", "n", "text"), start,
                    "node long, n long, shown int, shingles array<long>")


def comparable_sets(sets: DataFrame) -> DataFrame:
    """Those of ``sets`` of which others hold enough shingles: ``rest``, all but its own."""
    own = (sets.select("node", "n", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.count("*").alias("sets"), F.min("node").alias("node"), F.min("n").alias("n"))
           .filter("sets = 1").groupBy("node", "n").agg(F.count("*").alias("own")))
    return (sets.join(own, ["node", "n"], "left")
            .withColumn("rest", F.col("n") - F.coalesce("own", F.lit(0))).drop("own")
            .filter("4 * rest >= 3 * n"))


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough."""
    side = {s: sets.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"),
                           F.col("shingles").alias(f"set_{s}")) for s in "ab"}
    both = pairs.select("a", "b").join(side["b"], "b").join(side["a"], "a")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.filter(similar("a", "b", shared)).select("a", "b")


def shingle_index(sets: DataFrame) -> DataFrame:
    """(key, shingle, node, n, rest) for every shown shingle that several nodes show."""
    shown = sets.select("node", "n", "rest", "shingles", F.posexplode(
        F.slice("shingles", F.lit(1), F.col("shown"))).alias("i", "shingle"))
    shown = shown.select("node", "n", "rest", "shingle", F.get("shingles", F.col("i") + 1).alias("next"))
    key = F.when(F.col("nodes") <= FREQUENT, F.xxhash64("shingle")).otherwise(
        F.xxhash64("shingle", "next"))
    return in_several(shown, "shingle", "nodes").select(key.alias("key"), "shingle", "node", "n", "rest")


def mixed_keys(index: DataFrame) -> DataFrame:
    """Keys whose nodes are in more than one component."""
    ends = index.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return ends.filter("low < high").select("key")


def rare_prefix_pairs(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) from different components that can still be similar enough.

    Shingles are ordered from rare to frequent. The first one that two sets share
    needs enough shingles after it on both sides (``rest``), so only the start of
    each set is indexed. What all copies of a text have in common comes late in
    that order, past the start of any copy that differs too much from them.
    """
    each = sets.select("node", "component", "n", F.explode("shingles").alias("key"))
    ordered = in_several(each, "key", "sets").groupBy("node", "component", "n").agg(
        F.sort_array(F.collect_list(F.struct("sets", "key"))).alias("by_rarity"))
    starts = (ordered.withColumn("most", F.size("by_rarity"))
              .withColumn("by_rarity", F.slice("by_rarity", 1, F.greatest(
                  F.lit(0), F.floor(F.col("most") - 0.75 * F.col("n")) + 1).cast("int")))
              .select("node", "component", "n", "most", F.posexplode("by_rarity").alias("i", "s"))
              .select("node", "component", "n", (F.col("most") - F.col("i")).alias("rest"), "s.key"))
    starts = stored(starts, "rare-prefixes")
    smallest = starts.groupBy("key").agg(F.min("n").alias("least_n"))
    able = starts.join(smallest, "key").filter("7 * rest >= 3 * (n + least_n)")
    able = stored(able.join(mixed_keys(able), "key"), "open-prefixes")
    side = {s: able.select("key", F.col("node").alias(s), *(F.col(c).alias(f"{c}_{s}")
                                                            for c in ("component", "n", "rest")))
            for s in "ab"}
    return (side["a"].join(side["b"], "key").filter("component_a < component_b")
            .filter(similar("a", "b", F.least("rest_a", "rest_b"))).select("a", "b").distinct())


def near_links(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, component) of all ``nodes`` (node, n) with a link."""
    sets = stored(whole_sets(docs, nodes), "shingle-sets")
    sets = stored(comparable_sets(sets), "comparable-sets")
    index = stored(shingle_index(sets), "shingle-index")

    member = F.struct((1 - F.col("rest") / F.col("n")).alias("own"), "node", "n", "rest")
    centres = index.groupBy("key").agg(F.min(member).alias("c"), F.count("*").alias("nodes")).filter(
        "nodes > 1").select("key", F.col("c.node").alias("a"), F.col("c.n").alias("n_a"),
                            F.col("c.rest").alias("rest_a"))
    possible = similar("a", "b", F.least("rest_a", "rest_b"))
    named = index.select("key", F.col("node").alias("b"), F.col("n").alias("n_b"),
                         F.col("rest").alias("rest_b"))
    stars = named.join(centres, "key").filter("a != b").filter(possible).select("a", "b").distinct()
    links = stored(linked(stars, sets), "near-links")

    found = components(links)
    labelled = index.join(found, "node", "left").select(
        F.col("shingle").alias("key"), "node", "n", F.coalesce("component", "node").alias("component"))
    unsettled = labelled.join(mixed_keys(labelled), "key").groupBy("node", "n", "component").agg(
        F.count("*").alias("open")).filter(enough("open")).select("node", "component")
    across = rare_prefix_pairs(sets.select("node", "n", "shingles").join(unsettled, "node"))
    more = stored(linked(across, sets), "near-links")
    return components(links.union(more)) if more.take(1) else found


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its set size and the smallest linked ``doc_id``."""
    profile = stored(profiles(docs), "shingle-profiles")
    worded = profile.filter("n > 0").groupBy("digest")
    classes = stored(worded.agg(F.min(F.struct("doc_id", "n")).alias("c")).select(
        "digest", F.col("c.doc_id").alias("node"), "c.n"), "shingle-classes")
    prefixes = worded.agg(F.min(F.struct("doc_id", "prefix")).alias("c")).select(
        F.col("c.doc_id").alias("node"), "c.prefix")
    found = near_links(docs, stored(candidates(classes, prefixes), "candidates"))
    named = classes.select("digest", "node").join(found, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    return (profile.select("doc_id", F.col("n").alias("n_shingles"), "digest")
            .join(named, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` without near duplicates; the smallest id of a group stays."""
    first = near_duplicates(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(docs.columns).dropDuplicates(
        ["doc_id", "text"])


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(read_table(spark, data_dir, "documents"))
