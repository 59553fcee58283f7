"""Token alignment against a byte-by-byte definition."""

import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trawl.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts, files):
    """Groups and links of each text from the sets of bytes that the libraries' tokens cover."""
    a_side, b_side = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_side.encode_special_tokens = True
    letters, aligned, holders = token_alignment._byte_letters(), {}, Counter()

    def ends(parts):
        at = 0
        for part in parts:
            at += len(part)
            yield at
    for doc, text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, b_side.id_to_piece(i)) for i in b)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            aligned[doc] = (0, 0, 0, "", [])
            continue
        a_at, b_at = ([t for t, part in enumerate(side) for _ in part] for side in (a_bytes, b_bytes))
        links = [(a[i], b[j]) for i, j in sorted(set(zip(a_at, b_at)))]
        cuts, groups, i, j = sorted(set(ends(a_bytes)) & set(ends(b_bytes))), [], 0, 0
        a_ends, b_ends = list(ends(a_bytes)), list(ends(b_bytes))
        for cut in cuts:
            i2, j2 = a_ends.index(cut, i) + 1, b_ends.index(cut, j) + 1
            groups.append(",".join(map(str, a[i:i2])) + "|" + ",".join(map(str, b[j:j2])))
            i, j = i2, j2
        aligned[doc] = (len(a), len(b), len(groups), ";".join(groups), links)
        holders.update(set(links))
    top = {}
    for (i, _), n in holders.items():
        top[i] = max(top.get(i, 0), n)
    return {doc: (*row[:3], len(row[4]), row[3], sum(holders[x] == top[x[0]] for x in row[4]), sum(holders[x] for x in row[4]))
            for doc, row in aligned.items()}


@pytest.mark.parametrize("block_pairs", [5_000, 10**9])
def test_alignment_and_ratings(spark, frame, texts, files, block_pairs):
    odd = [(2000, "a▁b"), (2001, "<|endoftext|> and <s>"), (2002, "中文😀\n\n  x"), (2003, " "), (2004, "\0")]
    docs = frame.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    aligned = token_alignment.align(docs, *files, out="found").select("doc_id", "found.*", F.lit(7).alias("count_sum"))
    rated = token_alignment.rate_links(aligned, block_pairs).collect()
    found = {r["doc_id"]: tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")) for r in rated}
    assert len(rated) == len(texts) + len(odd)
    assert found == plain([*texts, *odd], files)


def test_no_rows(spark, files):
    none = token_alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert token_alignment.rate_links(none.select("doc_id", "alignment.*")).count() == 0


def test_words_one_by_one_and_together(files):
    """Made-up words with white space at either end; both ways to get their tokens agree."""
    aligner = token_alignment.load(*files)
    words = ["\n first", "second\n\t", "third  ", " fourth", "", "fifth,", "\n", "it's", "sixth"]
    together, alone = aligner.tokens(words), aligner._spelt_tokens(words, aligner.b.library.encode(words))
    for side in (0, 1):
        assert together[0][side].tolist() == alone[0][side].tolist() and together[1][side].tolist() == alone[1][side].tolist()
