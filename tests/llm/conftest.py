import os

import pytest

from trawl.llm.storage import read_documents


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def texts(spark, small_dir):
    """Real documents, and made-up odd ones: null, empty, periodic, repeated and very short texts."""
    docs = [(r["doc_id"], r["text"]) for r in read_documents(spark, small_dir).collect()]
    docs += [(1000, None), (1001, ""), (1002, "x " * 500), (1003, "x " * 300), (1004, "aaaa" * 4000), (1005, "a" * 60),
             (1006, "ab " * 40 + docs[3][1][10:300]), (1007, docs[5][1] + docs[5][1]), (1008, "é" * 100), (1009, " \t\n"),
             (1010, docs[7][1] + " end")]
    return docs


@pytest.fixture(scope="session")
def frame(spark, texts):
    """The texts as a table whose other columns have names that the operators use themselves."""
    rows = [(i, t, "s" if i % 3 else None, "en", i, "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size long, removal string, quality string").repartition(3)
