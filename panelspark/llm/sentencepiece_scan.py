"""SentencePiece BPE ids of texts of any length, by a parallel scan over chunks.

A sequence of pieces is the model's encoding of a text exactly when every two
neighbours in it are the encoding of their own concatenation. Encoding is thus a
best path through the lattice of pieces, where a step scores 0 if it is allowed
and minus infinity if not, and paths over parts of a text can be found apart:

1. A long text is cut into chunks. For the pieces that may lie across a chunk's
   left border (its entry states) the chunk finds those across its right border
   that an allowed path reaches: the finite entries of a max-plus transfer matrix.
2. The matrices of a text are combined from left to right, which fixes the piece
   that lies across each border.
3. Each chunk then traces its own pieces between its two borders.

Between characters that no piece of the vocabulary joins (mostly before a space)
every path breaks, so chunks work on short parts there and remember the ids of
those they have seen. Characters without a piece become UTF-8 byte pieces. Texts
that fit one chunk have no inner border and are encoded where they lie.

A null or empty text has no ids. Rows that repeat are encoded each on their own.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.rows import map_rows, read_table, stored

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_CHARS = 1 << 16
#: Parts and pairs of pieces that a worker remembers; beyond it memory starts anew.
MEMO_PARTS = 400_000
SPACE = "▁"
START = (-1, 0)  # the state before a text: no piece, next character 0


class Model:
    """Pieces of a BPE model and the encoding of parts of a text."""

    def __init__(self, proto: bytes):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=proto)
        size = p.get_piece_size()
        special = [i for i in range(size) if p.is_control(i) or p.is_unknown(i) or p.is_unused(i)]
        self.byte_ids = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        skipped = {*special, *self.byte_ids}
        self.ids = {p.id_to_piece(i): i for i in range(size) if i not in skipped}
        self.rank = {piece: -p.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.joined = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.space_breaks = not any(b == SPACE != a for a, b in self.joined)
        self.bytes_of = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.bytes_of |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.allowed: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """The model's own rule, for short texts: join the best pair, leftmost first."""
        pieces = list(text)
        while len(pieces) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(pieces, pieces[1:])]
            best = min(ranks)
            if best == np.inf:
                break
            i = ranks.index(best)
            pieces[i:i + 2] = [pieces[i] + pieces[i + 1]]
        return pieces

    def may_follow(self, a: str, b: str) -> bool:
        """Whether piece ``b`` may come after piece ``a``."""
        if a[-1] + b[0] not in self.joined:
            return True
        if (a, b) not in self.allowed:
            if len(self.allowed) >= MEMO_PARTS:
                self.allowed.clear()
            self.allowed[a, b] = self.merge(a + b) == [a, b]
        return self.allowed[a, b]

    def reach(self, text: str, state: tuple[int, int], limit: int) -> dict[int, tuple[int, int]]:
        """Pieces that allowed paths from ``state`` place, by where they end.

        States and pieces are (start, end) in ``text``; pieces start before ``limit``.
        """
        ends = {state[1]: state}
        for end in range(state[1] + 1, min(len(text), limit + self.longest - 1) + 1):
            for start in range(max(state[1], end - self.longest), min(end, limit)):
                before = ends.get(start)
                if before is None:
                    continue
                piece = text[start:end]
                if (piece in self.ids or end - start == 1) and (
                        before[0] < 0 or self.may_follow(text[before[0]:before[1]], piece)):
                    ends[end] = (start, end)
                    break
        return ends

    def trace(self, text: str, state: tuple[int, int], last: tuple[int, int]) -> bytes:
        """Ids of the pieces after ``state`` up to and with ``last``."""
        ends, out = self.reach(text, state, last[0] + 1), []
        while last != state:
            piece = text[last[0]:last[1]]
            out.append([self.ids[piece]] if piece in self.ids
                       else [self.byte_ids[b] for b in piece.encode()])
            last = ends[last[0]]
        return np.array([i for ids in reversed(out) for i in ids], "<i4").tobytes()

    def breaks(self, text: str, i: int) -> bool:
        return text[i - 1:i + 1] not in self.joined

    def part(self, text: str) -> bytes:
        """Ids of a part that starts and ends where every path breaks."""
        if text not in self.parts:
            if len(self.parts) >= MEMO_PARTS:
                self.parts.clear()
            end = self.reach(text, START, len(text))[len(text)]
            self.parts[text] = self.trace(text, START, end)
        return self.parts[text]

    def unspaced(self, text: str) -> bytes:
        """Ids of any text between two breaks, taken apart at its own breaks."""
        cuts = [0, *(i for i in range(1, len(text)) if self.breaks(text, i)), len(text)]
        return b"".join(self.part(text[a:b]) for a, b in zip(cuts, cuts[1:]))

    def word(self, text: str) -> bytes:
        """Ids of a word and the space before it, which is what the library expects."""
        if len(self.words) >= MEMO_PARTS:
            self.words.clear()
        if len(text) > 1 and text[-1] in ".,;:!?" and self.breaks(text, len(text) - 1):
            ids = (self.words.get(text[:-1]) or self.word(text[:-1])) + self.part(text[-1])
        else:
            ids = np.array(self.processor.encode(text), "<i4").tobytes()
        self.words[text] = ids
        return ids

    def between_breaks(self, text: str) -> bytes:
        """Ids of a text between two breaks, by words where single spaces break it."""
        if not text:
            return b""
        first, *rest = text.split(SPACE)
        if not self.space_breaks or "" in rest:
            return self.unspaced(text)
        known = self.words
        return (self.unspaced(first) if first else b"") + b"".join(
            [known[w] if w in known else self.word(w) for w in rest])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def worker_model(proto: bytes) -> Model:
    """The model of this worker process, with what it remembers from earlier tasks."""
    return Model(proto)


def borders(model: Model, text: str, low: int, high: int) -> tuple[int, int] | None:
    """First and last break in ``text`` from ``low`` to ``high``."""
    first = next((i for i in range(low, high + 1) if model.breaks(text, i)), None)
    if first is None:
        return None
    return first, next(i for i in range(high, first - 1, -1) if model.breaks(text, i))


def entry_states(model: Model, text: str, at: int) -> list[tuple[int, int]]:
    """Pieces that start before ``at`` and end there or later."""
    return [(s, e) for s in range(max(0, at - model.longest), at)
            for e in range(at, min(len(text), s + model.longest) + 1)
            if text[s:e] in model.ids or e - s == 1]


def transfer(model: Model, text: str, low: int, high: int,
             first: bool) -> list[tuple[tuple[int, int], tuple[int, int]]]:
    """Finite entries of a chunk's matrix: (entry state, exit state) pairs.

    The chunk is ``text[low:high]``; what lies around it is context.
    """
    entries = [(-1, low)] if first else entry_states(model, text, low)
    inner = borders(model, text, low + model.longest, high - 1)
    if inner is None:
        return [(a, b) for a in entries for b in model.reach(text, a, high).values()
                if b[0] < high <= b[1]]
    alive = [a for a in entries if inner[0] in model.reach(text[:inner[0]], a, inner[0])]
    exits = [b for b in model.reach(text, (-1, inner[1]), high).values() if b[0] < high <= b[1]]
    return [(a, b) for a in alive for b in exits]


def chunk_ids(model: Model, text: str, low: int, high: int, entry, end) -> bytes:
    """Ids of the pieces that start in the chunk, given the states at its borders."""
    inner = borders(model, text, low + model.longest, high - 1)
    if inner is None:
        return model.trace(text, entry, end)
    a, b = inner
    head = model.trace(text[:a], entry, model.reach(text[:a], entry, a)[a])
    return head + model.between_breaks(text[a:b]) + model.trace(text, (-1, b), end)


def combine(parts: list) -> list[tuple[int, list[int], list[int]]]:
    """States at the borders of every chunk on the one path through all chunks.

    ``parts`` holds (chunk number, [[entry, exit], ...]) with states relative to
    the chunk's left and right border, so an exit equals the next chunk's entry.
    """
    parts = sorted(parts, key=lambda part: part[0])
    came: list[dict] = []  # per chunk: reachable exit -> its entry
    for _, pairs in parts:
        came.append({tuple(b): tuple(a) for a, b in pairs if not came or tuple(a) in came[-1]})
    state = next(b for b in came[-1] if b[1] == 0)  # the path that ends with the text
    out = []
    for (number, _), back in zip(reversed(parts), reversed(came)):
        out.append((number, list(back[state]), list(state)))
        state = back[state]
    return out


def encode(docs: DataFrame, model_path: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Ids per chunk: (doc_id, text_hash, chunk, ids, restored).

    ``restored`` says that decoding the ids gives the model's normal form of the
    text back (for texts of several chunks: of the part that the pieces cover).
    """
    with open(model_path, "rb") as f:
        proto = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    is_long = F.length(F.coalesce("text", F.lit(""))) > chunk_chars
    out = "doc_id long, text_hash long, chunk int, ids array<int>, restored boolean"

    def start_short():
        model = worker_model(proto.value)

        def short(doc_id, text, text_hash):
            text = model.processor.normalize(text or "")
            ids = np.frombuffer(model.between_breaks(text), "<i4")
            yield (doc_id, text_hash, 0, ids,
                   model.decode(ids) == text.replace(SPACE, " ").encode())
        return short

    def start_cut():
        model = worker_model(proto.value)
        around = 2 * model.longest

        def cut(doc_id, text, text_hash, row):
            text = model.processor.normalize(text)
            for i, low in enumerate(range(0, len(text), chunk_chars)):
                left, high = max(0, low - around), min(len(text), low + chunk_chars)
                yield row, doc_id, text_hash, i, text[left:high + around], low - left, high - left
        return cut

    def start_transfer():
        model = worker_model(proto.value)

        def matrix(row, i, text, low, high):
            pairs = transfer(model, text, low, high, i == 0)
            yield row, i, [[[a - low if a >= 0 else -model.longest - 1, b - low],
                            [c - high, d - high]] for (a, b), (c, d) in pairs]
        return matrix

    def start_combine():
        def states(row, parts):
            for number, entry, end in combine([(p["chunk"], p["pairs"]) for p in parts]):
                yield row, number, entry, end
        return states

    def start_trace():
        model = worker_model(proto.value)

        def trace(doc_id, text_hash, i, text, low, high, entry, end):
            entry = (-1, low) if i == 0 else (low + entry[0], low + entry[1])
            end = (high + end[0], high + end[1])
            ids = np.frombuffer(chunk_ids(model, text, low, high, entry, end), "<i4")
            covered = text[entry[1]:end[1]].replace(SPACE, " ").encode()
            yield doc_id, text_hash, i, ids, model.decode(ids) == covered
        return trace

    short = map_rows(rows.filter(~is_long), start_short, out)
    # Each row has chunks of its own, also one that repeats another; the numbers are stored.
    long = rows.filter(is_long).withColumn("row", F.monotonically_increasing_id())
    chunks = stored(map_rows(long, start_cut, "row long, doc_id long, text_hash long, chunk int,"
                                              " text string, low int, high int").repartition(
        "row", "chunk"), "text-chunks")
    matrices = map_rows(chunks.select("row", "chunk", "text", "low", "high"), start_transfer,
                        "row long, chunk int, pairs array<array<array<int>>>")
    # One small matrix per chunk: what a text's group holds is bounded by a string's length.
    grouped = matrices.groupBy("row").agg(F.collect_list(F.struct("chunk", "pairs")).alias("parts"))
    states = map_rows(grouped, start_combine, "row long, chunk int, entry array<int>, exit array<int>")
    placed = chunks.join(states, ["row", "chunk"]).select(
        "doc_id", "text_hash", "chunk", "text", "low", "high", "entry", "exit")
    return short.unionByName(map_rows(placed, start_trace, out))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, text) from the rows that ``encode`` returns."""
    with open(model_path, "rb") as f:
        proto = encoded.sparkSession.sparkContext.broadcast(f.read())

    def start():
        model = worker_model(proto.value)

        def restore(doc_id, text_hash, chunk, ids):
            yield doc_id, text_hash, chunk, model.decode(np.array(ids, np.int64))
        return restore

    parts = map_rows(encoded.select("doc_id", "text_hash", "chunk", "ids"), start,
                     "doc_id long, text_hash long, chunk int, data binary")
    whole = parts.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("chunk", "data"))).alias("parts"))
    text = F.decode(F.aggregate("parts", F.lit(b""), lambda t, p: F.concat(t, p["data"])), "UTF-8")
    return whole.select("doc_id", F.regexp_replace(text, "^ ", "").alias("text"))


def encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as ids, each chunk checked against its text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", "chunk", F.size("ids").alias("n_tokens"), "ids", "restored")
