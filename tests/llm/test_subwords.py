"""SentencePiece encoding against the library and against plain merging."""

import os
import random

import pytest

from trawl.llm import subwords


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_texts_as_the_library_encodes_them(frame, texts, model):
    library = subwords.load(model).library
    encoded = subwords.encode(frame, model, out="size")   # replaces a column
    found = {r["doc_id"]: (r["size"], r["text"]) for r in subwords.decode(encoded, model, ids="size").collect()}
    expected = {i: library.encode(t or "") for i, t in texts}
    assert found == {i: (ids, library.decode(ids)) for i, ids in expected.items()}


def test_odd_strings(model):
    """Made-up strings of spaces, control characters, unknown characters and names of special pieces."""
    pieces, rng = subwords.load(model), random.Random(11)
    parts = [" ", "  ", "\t", "\n", "\r\n", "▁", "a", "the", " th", "ing", "é", "中", "😀", "\0", "22", "==", "---", "<s>", "<0x41>", "�"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        ids = pieces.encode(text)
        assert ids == pieces.library.encode(text) and pieces.decode(ids) == pieces.library.decode(ids)


def test_units_equal_plain_merging(model):
    pieces, rng = subwords.load(model), random.Random(12)
    for _ in range(500):
        text = "▁" * rng.randint(0, 9) + "".join(rng.choices("aeinrst=-", k=rng.randint(1, 40)))
        ids = pieces.unit_ids(text)
        assert [pieces.library.id_to_piece(i) for i in ids] == pieces.merged(text)


def test_no_rows_and_null_ids(spark, model):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert subwords.decode(subwords.encode(none, model), model).count() == 0
    row = subwords.decode(spark.createDataFrame([(None,)], "ids array<int>"), model).first()
    assert row["text"] is None
