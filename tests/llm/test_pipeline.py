"""The stages from raw documents to token ids on documents made up for the test."""

import os
import random

import pytest

import corpus_pipeline
from panelspark.llm.rows import stored


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(21)

    def line():
        return " ".join(rng.choice("kmnrst") + rng.choice("aeiou") + rng.choice("lmnr") + str(rng.randrange(99))
                        for _ in range(30))

    texts = {i: "\n".join(line() for _ in range(5)) for i in range(8)}
    item = "what is the name of the river that runs through the old town"
    changed = texts[0].split("\n")
    changed[2] = changed[2].replace(" ", " x ", 1)
    texts |= {10: "too short", 11: None, 12: texts[0], 13: "\n".join(changed), 14: line() + " " + item + "\n" + line(),
              15: "\n".join([line(), line(), texts[1].split("\n")[0], line()])}
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, 7, "a", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lines_removed int, cut string, n_chars long"
                          ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts


def test_each_stage_drops_what_it_should(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, ids = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, path), "stage")
        assert docs.columns == columns, name
        rows = {r.doc_id: r for r in docs.collect()}
        ids.append(set(rows))
        assert all(r.n_chars == len(r.text) and r.lines_removed == 7 for r in rows.values())
    good = set(range(8)) | {15}
    assert ids == [good | {12, 13, 14}, good | {14}, good | {14}, good]
    assert rows[15].text.count("\n") == 2 and rows[1].text == texts[1]


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no tokenizer files")
def test_the_whole_run_ends_in_token_ids(spark, folder):
    path, _ = folder
    ids = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in ids.collect() if r.restored and r.ids} == set(range(8)) | {15}
