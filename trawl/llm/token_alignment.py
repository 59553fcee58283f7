"""Align the tokens of two tokenizers over the same text, and rate how often two tokens meet.

Both tokenizers begin a token at a single blank between words, so texts are cut there and each distinct
word of a batch is aligned once.  The tokens of both sides cover the same bytes.  Every token points to the farthest-right token of the
other side that it overlaps, unless both end at the same byte.  Doubling these pointers for whole
batches at once leads every token to the last one of its group: the smallest stretch of text that
begins and ends at a token boundary on both sides.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.llm import subwords
from trawl.llm.storage import stored

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TOKENS = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
_SLICE = 2 << 20   # characters of text that are aligned at a time
#: A blank between two characters that are no white space: no token of either side crosses it.
_WORD = re.compile(r"(?<=\S) (?=\S)")
_WIDTH = 32   # bits of the second id in a pair


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE vocabulary whose ids follow the order of its merges; special tokens are left out."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as file:
            described = json.load(file)
        letters, special = _byte_letters(), {t["id"] for t in described["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if i not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token


class Aligner:
    """Both vocabularies, with the byte length and the printed forms of every token."""

    def __init__(self, byte_level_file: str, pieces_file: str):
        self.a, self.b = ByteTokens(byte_level_file), subwords.load(pieces_file)
        self.lengths = [np.array(list(map(len, side.bytes)), np.int64) for side in (self.a, self.b)]
        size = max(map(len, self.lengths))
        # each id behind each separator: first of all, first of a group, first of its second side, any other
        self.printed = np.array([f"{mark}{i}" for mark in ("", ";", "|", ",") for i in range(size)], object).reshape(4, size)

    def tokens(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """(ids, sizes) of both sides: the tokens of a blank and each word, and how many each word has.

        Words that either side does not spell exactly have none.
        """
        found = self.b.library.encode(words, num_threads=1)
        sizes = [np.zeros(0, np.int64), np.fromiter(map(len, found), np.int64, len(words))]
        ids = [np.zeros(0, np.int64), np.fromiter(chain.from_iterable(found), np.int64, int(sizes[1].sum()))]
        # one call for all words; where one begins with white space, which would join that before it, a new line begins
        starts = [0, *(i for i, word in enumerate(words) if i and word[:1].strip() == ""), len(words)]
        lines = [" " + " ".join(words[a:b]) for a, b in pairwise(starts) if a < b]
        if lines:
            ids[0] = np.concatenate([self.a.encoding.encode_to_numpy(line) for line in lines]).astype(np.int64)
        raw = "".join(lines).encode()
        if any(b"".join(map(side.bytes.__getitem__, i.tolist())) != raw for side, i in zip((self.a, self.b), ids)):
            return self._spelt_tokens(words, found)
        word_ends = np.cumsum(np.fromiter((len(word.encode()) + 1 for word in words), np.int64, len(words)))
        sizes[0] = np.bincount(np.searchsorted(word_ends, np.cumsum(self.lengths[0][ids[0]])), minlength=len(words))
        return ids, sizes

    def _spelt_tokens(self, words: list[str], found: list[list[int]]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """As ``tokens``, word by word, for words of which some cannot be spelt."""
        both = []
        for word, b in zip(words, found):
            a, raw = self.a.encoding.encode_ordinary(" " + word), (" " + word).encode()
            same = b"".join(map(self.a.bytes.__getitem__, a)) == raw == b"".join(map(self.b.bytes.__getitem__, b))
            both.append((a, b) if same else ([], []))
        sizes = [np.array([len(ids[side]) for ids in both], np.int64) for side in (0, 1)]
        return [np.fromiter(chain.from_iterable(ids[side] for ids in both), np.int64) for side in (0, 1)], sizes

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """One row for each text, put together from its words."""
        places: dict[str, int] = {}

        def numbered(text: str | None) -> np.ndarray:
            # the piece model writes blanks as U+2581 and cannot spell that character itself
            found = _WORD.split(text) if text and subwords.SPACE not in text else []
            return np.fromiter((places.setdefault(w, len(places)) for w in found), np.int32, len(found))
        words = list(map(numbered, texts))
        known = self._align_words(list(places))
        del places
        sizes = np.stack([known.field(i).to_numpy() for i in range(4)])
        groups, spelt = known.field("groups").to_pylist(), sizes[0] > 0
        words = [w if spelt[w].all() else w[:0] for w in words]
        totals = np.array([sizes[:, w].sum(axis=1) for w in words], np.int64).reshape(len(texts), 4).T
        written = [";".join(map(groups.__getitem__, w.tolist())) for w in words]

        pairs, times = known.field("pairs"), known.field("times").flatten().to_numpy()
        starts, pairs = pairs.offsets.to_numpy(), pairs.flatten().to_numpy()
        held, often = [], []
        for w in words:
            distinct, count = np.unique(w, return_counts=True)
            length = starts[distinct + 1] - starts[distinct]
            at = np.arange(length.sum()) + np.repeat(starts[distinct] - np.cumsum(length) + length, length)
            order = np.argsort(pairs[at], kind="stable")
            found, at = pairs[at][order], (times[at] * np.repeat(count, length))[order]
            new = np.flatnonzero(np.diff(found, prepend=-1))
            held.append(found[new])
            often.append(np.add.reduceat(at, new).astype(np.int32) if len(new) else at.astype(np.int32))
        return _rows(*map(pa.array, totals), pa.array(written, pa.string()), pa.array(held, pa.list_(pa.int64())), pa.array(often, pa.list_(pa.int32())))

    def _align_words(self, texts: list[str]) -> pa.StructArray:
        """One row for each word.  All words lie behind each other on one line of bytes."""
        ids, sizes = self.tokens(texts)
        if not len(ids[0]):
            none = pa.array([0] * len(texts), pa.int64())
            return _rows(none, none, none, none, pa.array([""] * len(texts)), *(pa.array([[]] * len(texts), pa.list_(t)) for t in (pa.int64(), pa.int32())))
        ends = [np.cumsum(self.lengths[side][ids[side]]) for side in (0, 1)]
        last = group_ends(*ends)
        doc = [np.repeat(np.arange(len(texts)), sizes[side]) for side in (0, 1)]
        heads = [np.diff(last[side], prepend=-1) > 0 for side in (0, 1)]
        group = [np.cumsum(heads[side]) for side in (0, 1)]        # both sides have a token in every group
        n_groups = np.bincount(doc[0][heads[0]], minlength=len(texts))

        # links: from the token that holds a token's first byte to the one that holds its last
        first = np.searchsorted(ends[1], ends[0] - self.lengths[0][ids[0]], "right")
        count = np.searchsorted(ends[1], ends[0], "left") - first + 1
        link_a = np.repeat(np.arange(len(ids[0])), count)
        link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(count) - count, count) + first[link_a]
        pair = (ids[0][link_a] << _WIDTH) | ids[1][link_b]
        n_links = np.bincount(doc[0][link_a], minlength=len(texts))
        order = np.lexsort((pair, doc[0][link_a]))
        pair, at = pair[order], doc[0][link_a][order]
        new = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 0))
        times = np.diff(new, append=len(pair)).astype(np.int32)
        offsets = pa.array(np.searchsorted(at[new], np.arange(len(texts) + 1)).astype(np.int32))
        return _rows(*map(pa.array, (*sizes, n_groups, n_links)), pa.array(self._written(ids, doc, group, heads, len(texts))),
                     pa.ListArray.from_arrays(offsets, pa.array(pair[new])), pa.ListArray.from_arrays(offsets, pa.array(times)))

    def _written(self, ids, doc, group, heads, texts: int) -> list[str]:
        """Groups as text: ``a1,a2|b1;a3|b2``, the ids of both sides in order."""
        side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
        order = np.lexsort((side, np.concatenate(group)))          # stable: tokens stay in their order
        mark = np.concatenate([np.where(heads[0], 1, 3), np.where(heads[1], 2, 3)])[order]
        owner = np.concatenate(doc)[order]
        mark[np.diff(owner, prepend=-1) > 0] = 0
        words = self.printed[mark, np.concatenate(ids)[order]]
        bounds = np.searchsorted(owner, np.arange(texts + 1))
        return ["".join(words[bounds[i]:bounds[i + 1]]) for i in range(texts)]


def _rows(*columns: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(columns, names=[field.split()[0] for field in _TOKENS.split(", ")])


def group_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the tokens that end at ``a`` and at ``b``, the end of their group.  Both end at the same byte at last."""
    ends = np.concatenate([a, b])
    to_b, to_a = len(a) + np.searchsorted(b, a), np.searchsorted(a, b)   # the token that holds the last byte
    target = np.concatenate([to_b, to_a])
    target = np.where(ends[target] > ends, target, np.arange(len(ends)))
    while True:
        further = target[target]
        if np.array_equal(further, target):
            return ends[target[:len(a)]], ends[target[len(a):]]
        target = further


@lru_cache(maxsize=2)
def load(byte_level_file: str, pieces_file: str) -> Aligner:
    """The vocabularies of two files, built once in each Python worker."""
    return Aligner(byte_level_file, pieces_file)


def align(docs: DataFrame, byte_level_file: str, pieces_file: str, text: str = "text", out: str = "alignment") -> DataFrame:
    """Add ``out``: token counts, groups as text, and each distinct pair of overlapping tokens with its times.

    Null and empty texts, and those that a side cannot spell exactly, have no tokens.  Both files must
    be readable on every executor.  An existing column ``out`` is replaced.
    """
    @F.arrow_udf(f"struct<{_TOKENS.replace(' ', ':').replace(',:', ',')}>")
    def aligned(texts: pa.Array) -> pa.Array:
        aligner, found, start = load(byte_level_file, pieces_file), [], 0
        held = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)) // _SLICE
        for end in [*(np.flatnonzero(np.diff(held)) + 1), len(texts)]:
            found.append(aligner.align(texts[start:end].to_pylist()))
            start = end
        return pa.concat_arrays(found)
    return docs.withColumn(out, aligned(F.col(text)))


def rate_links(aligned: DataFrame, block_pairs: int = 2_000_000) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_best`` and ``count_sum``.

    A pair counts the rows that hold it.  ``n_best`` is the number of links whose pair is the most
    common one of its first token, ``count_sum`` the sum of the counts of all links.  Rows are dealt into
    blocks of about ``block_pairs`` pairs; a block asks once for each pair it holds, so a pair that all
    rows share is looked up once a block.  Rows without pairs have zeros.
    """
    spark = aligned.sparkSession
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    total = rows.agg(F.sum(F.size("pairs"))).first()[0] or 0
    blocks = 1 + total // block_pairs
    block = F.pmod(F.xxhash64("_row"), F.lit(blocks)).alias("block")
    held = rows.select(block, F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count(F.lit(1)).alias("n"))
    held = stored(held, "held_pairs")
    counts = stored(held.groupBy("pair").agg(F.sum("n").alias("n")), "pair_counts")
    # one row for each token of the first vocabulary
    first = F.shiftright("pair", _WIDTH)
    best = F.broadcast(counts.groupBy(first.alias("a")).agg(F.max("n").alias("most")))
    rated = counts.join(best, first == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    asked = held.select("block", "pair").join(rated, "pair")
    links = rows.select("_row", "pairs", "times", block)

    def rate(docs: pa.Table, known: pa.Table) -> pa.Table:
        docs, known = docs.combine_chunks(), known.sort_by("pair")
        pair, n, top = (known[c].to_numpy() for c in ("pair", "n", "best"))
        lists = docs["pairs"].combine_chunks()
        times = docs["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        at = np.searchsorted(pair, lists.flatten().to_numpy())
        owner = np.repeat(np.arange(len(docs)), lists.value_lengths().to_numpy())
        sums = np.zeros((2, len(docs)), np.int64)
        np.add.at(sums[0], owner, times * top[at])
        np.add.at(sums[1], owner, times * n[at])
        return pa.table({"_row": docs["_row"], "n_best": sums[0], "count_sum": sums[1]})

    found = (links.where(F.size("pairs") > 0).groupBy("block").cogroup(asked.groupBy("block"))
             .applyInArrow(rate, "_row long, n_best long, count_sum long"))
    zero = F.lit(0).cast("long")
    return rows.drop("pairs", "times", "n_best", "count_sum").join(found, "_row", "left").drop("_row").withColumns(
        {c: F.coalesce(c, zero) for c in ("n_best", "count_sum")})
