"""Encoders against the tokenizer libraries, and what is written against what is read."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm import sentencepiece_scan, token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizer files")


def test_scan_over_small_chunks_equals_the_library(spark):
    path = os.path.join(FOLDER, sentencepiece_scan.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    parts = ["tion", " the", "aaaa", "    ", "1990", "é", "漢", "\n", "in", "q"]
    texts = ["".join(rng.choice(parts) for _ in range(120)) for _ in range(6)]
    rows = list(enumerate([*texts, "short text", "", None, texts[0].replace(" ", "")]))
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    encoded = sentencepiece_scan.encode(docs, path, chunk_chars=50).cache()
    got = {}
    for r in sorted(encoded.collect(), key=lambda r: (r.doc_id, r.chunk)):
        assert r.restored
        got.setdefault(r.doc_id, []).extend(r.ids)
    assert got == {i: library.encode(t or "") for i, t in rows}
    back = {r.doc_id: r.text for r in sentencepiece_scan.decode(encoded, path).collect()}
    assert back == {i: t or "" for i, t in rows}


def test_token_files_hold_every_document_in_order(spark, docs, texts, workdir):
    path = os.path.join(FOLDER, token_files.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, f"file://{workdir}/ids", path, sequence_length=16)
    start, expected = 0, []
    for i, text in sorted(texts, key=lambda r: (r[0], r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_files.read_token_files(files).collect()) == expected


@pytest.mark.parametrize("text", ["a  b", "a\n b ", " x", "a \n\n b  ", "it's 12th, x.\nY", "<NAME>",
                                  "the <NAME> here", "the end.<NAME>\nNew text", "<NAME> <NAME>a"])
def test_texts_are_encoded_as_by_the_library(text):
    """<NAME> stands for each added token of the model."""
    path = os.path.join(FOLDER, token_files.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    for token in library.get_added_tokens_decoder().values():
        named = text.replace("<NAME>", token.content)
        assert encoder.encode(named).tolist() == library.encode(named, add_special_tokens=False).ids


def test_empty_tables(spark, no_docs, workdir):
    path = os.path.join(FOLDER, token_files.TOKENIZER_FILE)
    assert sentencepiece_scan.encode(
        no_docs, os.path.join(FOLDER, sentencepiece_scan.MODEL_FILE)).count() == 0
    files = token_files.write_token_files(no_docs, f"file://{workdir}/none", path)
    assert token_files.read_token_files(files).count() == 0


def test_repeated_rows_are_encoded_each(spark):
    """Copies shorter and longer than a chunk, and rows that share an id."""
    path = os.path.join(FOLDER, sentencepiece_scan.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    short, long = "a few words", "many more words than a chunk holds " * 5
    rows = [(1, short), (1, short), (2, long), (2, long), (2, long + "end"), (None, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    encoded = sentencepiece_scan.encode(docs, path, chunk_chars=50)
    total = encoded.groupBy("doc_id").agg(F.sum(F.size("ids")).alias("n")).collect()
    expected = {}
    for i, text in rows:
        expected[i] = expected.get(i, 0) + len(library.encode(text))
    assert {r.doc_id: r.n for r in total} == expected
