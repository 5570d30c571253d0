"""Token ids as Arrow files of equal-length sequences.

Documents are ordered by id, encoded and written as one stream of ids, each
document followed by an end id. A file holds record batches with two
fixed-size-list columns: ``ids`` (sequences of ``sequence_length`` ids, 16 bits
each where the vocabulary allows it) and ``mask`` (true for ids, false for the
padding that ends a file). The lists' values lie in one buffer per batch, so a
reader that maps the file gets any sequence without copying. Beside each file
an index of the same format says where every document starts.

Files go to a folder that all executors share. Each task attempt writes files
with names of its own and the returned file list names those of the attempts
that succeeded, so a repeated task leaves an unused file, never a mixed one.

A null text counts as empty: its document is the end id alone. Rows that
repeat an id are ordered by text and written each on their own.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from panelspark.llm.rows import map_rows, read_table, stored
from panelspark.sources.storage import new_run_dir

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Distinct words whose ids a worker remembers; beyond it the memory starts anew.
MEMO_WORDS = 600_000

INDEX_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])


def byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level models write for each byte value."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder(dict):
    """Ids of whole texts as little-endian bytes; itself the memory of words seen.

    Byte-level models split a text before every space that follows another
    character, and between letters, marks and line ends, so such parts are
    encoded once and looked up afterwards. Texts with runs of spaces or names of
    added tokens, parts of any other make-up, and all texts of other models go to the
    tokenizer whole.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or r"(?!)")  # each has an id of its own in a text
        config = json.loads(definition)
        split = config.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not config.get("normalizer"))
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.alphabet = byte_alphabet()
        self.bare: dict[str, bytes] = {}  # parts without a space before them

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self.dtype).tobytes()

    def letters(self, part: str) -> bytes:
        """Ids of a run of letters, with or without one space before it."""
        written = part.encode().decode("latin-1").translate(self.alphabet)
        return np.array([t.id for t in self.tokenizer.model.tokenize(written)],
                        self.dtype).tobytes()

    def part(self, text: str) -> bytes:
        if text not in self.bare:
            if len(self.bare) >= MEMO_WORDS // 4:
                self.bare.clear()
            self.bare[text] = self.letters(text) if text.isalpha() else self.whole(text)
        return self.bare[text]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        head, line_end, tail = word.partition("\n")
        if word.isalpha():
            ids = self.letters(" " + word)
        elif word[-1] in ".," and word[:-1].isalpha():
            ids = self[word[:-1]] + self.part(word[-1])
        elif line_end and head and tail.isalpha() and not head[-1].isspace():
            return self[head] + self.part(line_end) + self.part(tail)
        else:
            ids = self.whole(" " + word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        first, *rest = text.split(" ")
        if self.by_word and first and "" not in rest and not self.added.search(text):
            data = self.part(first) + b"".join(map(self.__getitem__, rest))
        else:
            data = self.whole(text)
        return np.frombuffer(data, self.dtype)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """The encoder of this worker process, with what it remembers from earlier tasks."""
    return Encoder(definition)


class SequenceWriter:
    """Packs arrays of ids into sequences and writes them batch by batch."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.length, self.dtype = length, dtype
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting, self.n_waiting, self.total = [], 0, 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.total += len(ids)
        if self.n_waiting >= self.length * SEQUENCES_PER_BATCH:
            self.flush(self.n_waiting - self.n_waiting % self.length)

    def flush(self, n: int, padding: int = 0) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, self.dtype)
        kept = ids[n:].copy()
        ids = np.concatenate([ids[:n], np.zeros(padding, self.dtype)])
        self.waiting, self.n_waiting = [kept], len(kept)
        columns = [pa.array(ids), pa.array(np.arange(len(ids)) < n)]
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns],
            schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            self.flush(self.n_waiting, -self.n_waiting % self.length)
        self.file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str,
                      end_id: int = END_ID, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Write ``docs`` in ascending ``doc_id`` order; returns the list of files.

    One row per file: ``file`` (path without ending), ``part`` (its place in the
    order) and ``n_ids`` (ids in it, padding excluded). The rows are stored, so
    reading them again does not encode again.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        encoder = worker_encoder(definition.value)
        fs, root = pa.fs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        name = uuid.uuid4().hex
        part = first.column("part")[0].as_py()
        end = np.array([end_id], encoder.dtype)
        with (fs.open_output_stream(f"{root}/{name}.arrow") as sink,
              fs.open_output_stream(f"{root}/{name}.index") as index_sink,
              pa.ipc.new_file(index_sink, INDEX_SCHEMA) as index):
            out = SequenceWriter(sink, encoder.dtype, sequence_length)
            batch = first
            while batch is not None:
                starts, lengths = [], []
                for text in batch.column("text"):
                    ids = encoder.encode(text.as_py() or "")
                    starts.append(out.total)
                    lengths.append(len(ids) + 1)
                    out.add(ids)
                    out.add(end)
                index.write_batch(pa.record_batch(
                    [batch.column("doc_id"), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64())], schema=INDEX_SCHEMA))
                batch = next(batches, None)
            out.close()
        yield pa.record_batch({"file": [f"{folder}/{name}"], "part": pa.array([part], pa.int64()),
                               "n_ids": pa.array([out.total], pa.int64())})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text")
               .withColumn("part", F.spark_partition_id().cast("long")))
    return stored(ordered.mapInArrow(write, "file string, part long, n_ids long"), "token-files")


def map_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open an Arrow file; local ones are mapped into memory, not read."""
    fs, name = pa.fs.FileSystem.from_uri(path)
    local = isinstance(fs, pa.fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(name) if local else fs.open_input_file(name))


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, path: str):
        self.file = map_file(path + ".arrow")
        self.length = self.file.schema.field("ids").type.list_size
        self.ends = np.cumsum([0] + [self.file.get_batch(i).num_rows
                                     for i in range(self.file.num_record_batches)]) * self.length
        self.index = map_file(path + ".index")

    def ids(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from position ``start``; a view unless they cross a batch."""
        parts, end = [], start + length
        i = int(np.searchsorted(self.ends, start, "right")) - 1
        while start < end:
            stop = min(end, int(self.ends[i + 1]))
            values = self.file.get_batch(i).column("ids").values.to_numpy()
            parts.append(values[start - self.ends[i]:stop - self.ends[i]])
            start, i = stop, i + 1
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(document id, start in this file, its ids with the end id) in file order."""
        for i in range(self.index.num_record_batches):
            for doc_id, start, length in zip(*(c.to_pylist() for c in self.index.get_batch(i))):
                yield doc_id, start, self.ids(start, length)


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document, digested from the written files.

    ``start`` counts the ids of all documents before it, over all files.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    # One row per file: the window is over the file list, the reading is spread out again.
    spread = placed.repartition(max(1, files.count()), "file")

    def start():
        def read(path, offset):
            for doc_id, at, ids in TokenFile(path).documents():
                yield doc_id, offset + at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())
        return read

    return map_rows(spread.select("file", "before"), start,
                    "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, write the files and digest what is read back."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    files = write_token_files(read_table(spark, data_dir, "documents"),
                              new_run_dir(spark, "token-sequences"), tokenizer_path)
    return read_token_files(files)
