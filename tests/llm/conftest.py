import random

import pytest


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: copies, near copies, shared lines, null, empty and very short ones."""
    rng = random.Random(7)
    words = [a + b for a in "ka lo mi ne ru sta fe".split() for b in "ran tel os im ud".split()]
    prose = [" ".join(rng.choice(words) for _ in range(90)) for _ in range(12)]
    near = prose[0].split()
    near[40] = "changed"
    lines = "\n".join(prose[1][i:i + 130] for i in range(0, 500, 130))
    return [(1, prose[0]), (2, prose[0]), (3, " ".join(near)), (4, None), (5, ""), (6, "two words"),
            (7, "Two  WORDS"), (8, lines), (9, "start " + prose[3][:80] + "\n" + lines), (9, ""),
            (10, prose[4] + prose[0][50:260]), (10, prose[4] + prose[0][50:260]),
            *((20 + i, p) for i, p in enumerate(prose[5:]))]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with extra columns whose names operators also use inside."""
    rows = [(i, t, "src", 1, 2) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING, n INT, version INT")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.filter("doc_id < 0")
