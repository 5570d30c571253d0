"""From raw documents to token ids: the stages of a language-model training corpus.

Each stage gets the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns their token ids. ``run`` stores
every stage's result in the session's shared folder and reads it back, so a lost
executor never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import decontaminate, line_overlap, ngram_join, quality, sentencepiece_scan
from panelspark.llm.rows import read_table, stored

#: A document that loses more than the rest of its text to earlier ones is dropped.
MIN_SHARE_LEFT = 0.25


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that any quality rule rejects."""
    return quality.keep_good(docs)


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name in docs.columns:
        name += "_"
    return name


def delete_overlapping_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete blocks of lines that earlier documents hold, and documents of which little is left.

    The few changed lines that remain of a near copy are no text of their own.
    ``n_chars`` is kept up to date where ``docs`` has it.
    """
    chars, removed = unused(docs, "chars_before"), unused(docs, "lines_removed")
    cleaned = line_overlap.remove_overlaps(docs.withColumn(chars, F.length("text")), removed)
    whole = F.col(removed) == 0
    left = F.length("text")
    kept = cleaned.filter(whole | F.col("text").rlike(r"\S") & (left >= MIN_SHARE_LEFT * F.col(chars)))
    if "n_chars" in docs.columns:
        size = F.when(whole, F.col("n_chars")).otherwise(left)
        kept = kept.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, in chunks."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_scan.MODEL_FILE)
    return sentencepiece_scan.encode(docs, path)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", delete_overlapping_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
