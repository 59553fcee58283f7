"""Route every window of a corpus to the one task that can tell whether it repeats.

A window is a fixed number of consecutive tokens.  Its anchor is the smallest hash among its short
token runs, so equal windows have equal anchors wherever they stand.  Neighbouring windows mostly
share their anchor and travel as one passage; splitters sampled from the corpus cut the anchors
into ranges of near equal size, one per task.  Repeats inside one batch of documents are settled
before anything is shipped, so a passage that many documents share leaves each batch once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from trawl.llm.storage import parts, stored

_CHUNK = 1 << 17
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(32))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal."""
    a, b, half = _MIX
    x = x * a
    x ^= x >> half
    x *= b
    x ^= x >> half
    return x


@dataclass
class Passages:
    """Runs of windows that share an anchor.

    doc: document id; start: first window's token in the document; count: windows;
    anchor: their common anchor; at: first token's place in ``tokens``.
    """
    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    at: np.ndarray
    tokens: object

    def take(self, which: np.ndarray) -> Passages:
        return replace(self, **{k: getattr(self, k)[which] for k in ("doc", "start", "count", "anchor", "at")})

    def pieces(self, chosen: np.ndarray) -> Passages:
        """The runs of chosen windows; ``chosen`` has one flag for each window of each passage."""
        base = np.concatenate([[0], np.cumsum(self.count)])
        turn = np.empty(len(chosen) + 1, bool)
        turn[0], turn[-1] = True, True
        turn[1:-1] = chosen[1:] != chosen[:-1]
        turn[base] = True
        edges = np.flatnonzero(turn)
        first, size = edges[:-1], np.diff(edges)
        first, size = first[chosen[first]], size[chosen[first]]
        run = np.searchsorted(base, first, "right") - 1
        return Passages(self.doc[run], self.start[run] + first - base[run], size, self.anchor[run],
                        self.at[run] + first - base[run], self.tokens)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] of them), starts[1], ..."""
    if not len(starts):
        return np.zeros(0, np.int64)
    return np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())


def find_passages(docs: np.ndarray, bounds: np.ndarray, tokens, hashes: Callable[[int, int], np.ndarray],
                  length: int, gram: int) -> Passages:
    """Cut documents (tokens bounds[i] to bounds[i + 1]) into passages.

    ``hashes(a, b)`` gives the hashes of the token runs of ``gram`` tokens that start at a to b - 1.
    """
    width, total, cuts, lows = length - gram + 1, int(bounds[-1]), [], []
    for at in range(0, total, _CHUNK):
        end = min(at + _CHUNK, total)
        low = hashes(at, end + width - 1)
        reach = 1
        while 2 * reach <= width:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        if reach < width:
            low = np.minimum(low[:reach - width], low[width - reach:])
        cut = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
        begins = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end)] - at
        cut = np.unique(np.concatenate([cut, begins]))
        cuts.append(cut + at), lows.append(low[cut])
    if not cuts:
        none = np.zeros(0, np.int64)
        return Passages(none, none, none, none.view(np.uint64), none, tokens)
    first, low = np.concatenate(cuts), np.concatenate(lows)
    doc = np.searchsorted(bounds, first, "right") - 1
    last = np.minimum(np.concatenate([first[1:], [total]]), bounds[doc + 1] - length + 1)
    some = last > first
    first, doc = first[some], doc[some]
    return Passages(docs[doc], first - bounds[doc], last[some] - first, low[some], first, tokens)


def shared_anchors(rows: Passages, live: np.ndarray) -> np.ndarray:
    """Those of the passages ``live`` whose anchor another of them has too."""
    order = live[np.argsort(rows.anchor[live])]
    same = rows.anchor[order][1:] == rows.anchor[order][:-1]
    some = np.zeros(len(order), bool)
    some[1:] |= same
    some[:-1] |= same
    return np.sort(order[some])


def by_anchor(rows: Passages, live: np.ndarray, most: int = 1 << 19) -> list[np.ndarray]:
    """The passages ``live`` in groups of about ``most`` windows; those of one anchor stay together.

    Equal windows share their anchor, so each group can be judged by itself in little memory.
    """
    if not len(live):
        return []
    order = live[np.argsort(rows.anchor[live], kind="stable")]
    anchor, count = rows.anchor[order], rows.count[order]
    new = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1])
    before = (np.cumsum(count) - count)[new]
    return np.split(order, new[np.flatnonzero(np.diff(before // most)) + 1])


@dataclass(frozen=True)
class Method:
    """What sets one kind of repeat search apart.

    read: (doc ids, texts) -> passages of whole documents.
    cut: passages -> their tokens as bytes, joined.
    load: (doc, start, count, bytes) -> passages that ``cut`` has packed.
    judge: passages -> (windows that go, windows that others need to see), a flag for each window.
    """
    read: Callable
    cut: Callable
    load: Callable
    judge: Callable


_PACKED = "part int, doc binary, start binary, count binary, tokens binary"


def _pack(part: int, rows: Passages, tokens: bytes | None) -> dict:
    squeeze = zstandard.ZstdCompressor(level=3).compress
    return {"part": part, "doc": squeeze(np.diff(rows.doc, prepend=0).tobytes()), "start": squeeze(rows.start.astype(np.int64).tobytes()),
            "count": squeeze(rows.count.astype(np.int64).tobytes()), "tokens": None if tokens is None else squeeze(tokens)}


def _batches(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Documents in groups of about ``most`` bytes; a longer text makes a group by itself."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids.append(i), texts.append(t or b"")
            size += len(texts[-1])
            if size >= most:
                yield np.array(ids, np.int64), texts
                ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids, np.int64), texts


def repeated_windows(docs: DataFrame, method: Method, part_bytes: int, sample_rows: int = 2_000) -> DataFrame:
    """(doc_id, start, count): the runs of windows that ``method`` says must go.

    ``docs`` has doc_id (integer) and text.  The splitters come from about ``sample_rows``
    documents; they only balance the tasks and never change the result.  Batches and tasks hold the
    windows of about ``part_bytes`` of text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).where("doc_id is not null")
    size = texts.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    count = parts(size["bytes"] or 0, part_bytes)

    def sampled(batches):
        for ids, found in _batches(batches, part_bytes):
            anchors = method.read(ids, found).anchor
            yield pa.record_batch({"anchor": pa.array(anchors[::max(1, len(anchors) // 20_000)].view(np.int64))})

    some = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 + size["n"] // sample_rows)) == 0)
    anchors = np.sort(np.array([r[0] for r in some.mapInArrow(sampled, "anchor long").collect()], np.int64).view(np.uint64))
    splitters = anchors[(np.arange(1, count) * len(anchors)) // count] if len(anchors) else anchors

    def route(batches):
        for ids, found in _batches(batches, part_bytes):
            rows = method.read(ids, found)
            gone, needed = method.judge(rows)
            part = np.searchsorted(splitters, rows.anchor, "right")
            out = []
            settled = rows.pieces(gone)
            if len(settled.doc):
                out.append(_pack(int(part[0]), settled, None))
            rows = rows.pieces(needed)
            part = np.searchsorted(splitters, rows.anchor, "right")
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(count + 1))
            for p in np.flatnonzero(np.diff(edges)):
                own = rows.take(order[edges[p]:edges[p + 1]])
                out.append(_pack(int(p), own, method.cut(own)))
            yield pa.RecordBatch.from_pylist(out, pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in ("doc", "start", "count", "tokens")]]))

    def settle(table: pa.Table) -> pa.Table:
        done, open_rows = [], []
        for row in table.to_pylist():
            unpack = zstandard.ZstdDecompressor().decompress
            doc, start, size = (np.frombuffer(unpack(row[c]), np.int64) for c in ("doc", "start", "count"))
            doc = np.cumsum(doc)
            if row["tokens"] is None:
                done.append((doc, start, size))
            else:
                open_rows.append((doc, start, size, unpack(row["tokens"])))
        del table
        if open_rows:
            rows = method.load(*(np.concatenate([r[i] for r in open_rows]) for i in range(3)), [r[3] for r in open_rows])
            found = rows.pieces(method.judge(rows)[0])
            done.append((found.doc, found.start, found.count))
        return pa.table({n: np.concatenate([d[i] for d in done]) for i, n in enumerate(("doc_id", "start", "count"))})

    routed = texts.mapInArrow(route, _PACKED)
    return stored(routed.groupBy("part").applyInArrow(settle, "doc_id long, start long, count long"), "repeats")


def covered(start: np.ndarray, count: np.ndarray, length: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs (from, to) of tokens inside any of the windows."""
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + count + length - 1, -1)
    inside = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return turns[::2], turns[1::2]


def without_windows(docs: DataFrame, repeats: DataFrame, cut: Callable, kind: pa.DataType, out: str) -> DataFrame:
    """Add the struct ``out``, made by ``cut(text, starts, counts)`` from each text and its windows."""
    runs = repeats.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("start", "count")).alias("_runs"))
    joined = docs.join(runs, F.col("doc_id") == F.col("_doc"), "left")

    @F.arrow_udf(from_arrow_type(kind))
    def removed(texts: pa.Array, starts: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array([cut(t or b"", np.array(s or [], np.int64), np.array(c or [], np.int64))
                         for t, s, c in zip(texts.to_pylist(), starts.to_pylist(), counts.to_pylist())], kind)

    return joined.select(*[c for c in docs.columns if c != out], removed(
        F.col("text").cast("binary"), F.col("_runs.start"), F.col("_runs.count")).alias(out))

