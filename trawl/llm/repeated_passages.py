"""Remove word windows that occur anywhere else, by relative Lempel-Ziv parsing.

Passages with anchors of one range meet in one task and form its reference block, indexed by
window.  Every passage is factored greedily against the block: the longest copy found at the
cursor becomes a factor, and the cursor moves to the first window that reaches past the factor, so
windows across factor boundaries are looked up as well.  Factors of at least one window are
duplicate spans.  Since equal windows share their anchor, each passage meets every reference that
can match it.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trawl.llm.passages import Method, Passages, by_anchor, covered, find_passages, mixed, repeated_windows, spread, without_windows

LENGTH, _GRAM = 35, 4
_STEP = 1 << 16
_BASE = 0x9E3779B97F4A7C17   # odd, so powers can be divided out again modulo 2^64
_BYTES = np.random.default_rng(35).integers(0, 2**64, 256, np.uint64)
RESULT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.string())])


@dataclass
class Words:
    """Words in a buffer, each followed by a blank, with their hashes and some zeros behind these."""
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def words_of(data: bytes, length: int) -> Words:
    data = np.frombuffer(data, np.uint8)
    end = np.flatnonzero(data == 32)
    start = np.concatenate([[0], end[:-1] + 1]) if len(end) else end
    hashes = np.zeros(len(end) + length + _GRAM, np.uint64)
    up = down = np.zeros(0, np.uint64)
    for i in range(0, len(end), _STEP):
        a, b = start[i:i + _STEP], end[i:i + _STEP]
        size = int(b[-1] - a[0]) + 1
        if size > len(up):
            up, down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data[a[0]:b[-1]]] * up[:size - 1], dtype=np.uint64)])
        hashes[i:i + len(a)] = mixed((sums[b - a[0]] - sums[a - a[0]]) * down[a - a[0]])
    return Words(data, start, end, hashes)


def _joined(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return mixed(x * np.uint64(3) ^ y)


def _grams(hashes: np.ndarray):
    def of(a: int, b: int) -> np.ndarray:
        out = hashes[a + _GRAM - 1:b + _GRAM - 1]
        for k in range(_GRAM - 2, -1, -1):
            out = _joined(out, hashes[a + k:b + k])
        return out
    return of


def _read(length: int):
    def read(ids: np.ndarray, texts: list[bytes]) -> Passages:
        split = [t.split() for t in texts]
        bounds = np.concatenate([[0], np.cumsum([len(w) for w in split])]).astype(np.int64)
        words = words_of(b"".join(b" ".join(w) + b" " for w in split if w), length)
        return find_passages(ids, bounds, words, _grams(words.hashes), length, _GRAM)
    return read


def _cut(length: int):
    def cut(rows: Passages) -> bytes:
        first, words = rows.tokens.start[rows.at], rows.tokens
        return words.data[spread(first, words.end[rows.at + rows.count + length - 2] + 1 - first)].tobytes()
    return cut


def _load(length: int):
    def load(doc, start, count, pieces: list[bytes]) -> Passages:
        words = words_of(b"".join(pieces), length)
        sizes = count + length - 1
        at = np.cumsum(sizes) - sizes
        low = _grams(words.hashes)(0, len(words.end))
        for k in range(1, _GRAM):   # runs that cross into the next passage do not count
            low[at + sizes - k] = np.uint64(2**64 - 1)
        return Passages(doc, start, count, np.minimum.reduceat(low, at), at, words)
    return load


def factors(tokens: np.ndarray, first: np.ndarray, windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedy parse of passages (``windows[i]`` windows from token first[i]) against all of them.

    Gives a flag for each window inside a factor, and one for each window that repeats an earlier
    one of the index.
    """
    spans = {1: tokens}
    while 2 * max(spans) <= length:
        n = max(spans)
        spans[2 * n] = _joined(spans[n][:-n], spans[n][n:])
    widest = max(spans)
    end = np.cumsum(windows)
    at = spread(first, windows)                         # each window's first token
    last = np.repeat(end, windows)                      # end of each window's passage
    keys = _joined(spans[widest][at], spans[widest][at + length - widest])
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
    again = np.zeros(len(at), bool)
    again[order] = same[:-1]
    # each window's source in the index: the next equal one, and for the last the first
    source = np.full(len(at), -1)
    source[order[:-1][same[1:-1]]] = order[1:][same[1:-1]]
    tails, heads = np.flatnonzero(same[:-1] & ~same[1:]), np.flatnonzero(~same[:-1] & same[1:])
    source[order[tails]] = order[heads]
    inside = np.zeros(len(at), bool)
    cursor, stop = end - windows, end
    while len(cursor):
        found = source[cursor]
        size = (found >= 0).astype(np.int64)            # windows in the factor that starts here
        room = np.where(found >= 0, np.minimum(stop - cursor, last[found] - found), 0)
        for n in sorted(spans, reverse=True):
            longer = np.flatnonzero(size + n <= room)
            x, y = at[cursor[longer]] + size[longer] + length - 1, at[found[longer]] + size[longer] + length - 1
            size[longer[spans[n][x] == spans[n][y]]] += n
        inside[spread(cursor, size)] = True
        cursor = cursor + np.maximum(size, 1)
        cursor, stop = cursor[cursor < stop], stop[cursor < stop]
    return inside, again


def _judge(length: int):
    def judge(rows: Passages) -> tuple[np.ndarray, np.ndarray]:
        base = np.cumsum(rows.count) - rows.count
        gone, again = np.zeros((2, int(rows.count.sum())), bool)
        for block in by_anchor(rows, np.arange(len(rows.doc))):
            some = rows.take(block)
            sizes, place = some.count + length - 1, spread(base[block], some.count)
            tokens = np.concatenate([rows.tokens.hashes[spread(some.at, sizes)], np.zeros(length, np.uint64)])
            gone[place], again[place] = factors(tokens, np.cumsum(sizes) - sizes, some.count, length)
        return gone, ~again                              # one of each repeated window speaks for all
    return judge


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, out: str = "removal",
                             part_bytes: int = 4 << 20) -> DataFrame:
    """Add ``out``: n_words, n_removed, the removed spans (words) and the kept words of each text.

    A word goes if any window of ``length`` words over it also starts anywhere else, in the same
    document or another; all its occurrences go.  doc_id is an integer key that no two rows share.
    Null texts have no words, and shorter texts stay whole.  An existing column ``out`` is replaced.
    """
    if length < 2 * _GRAM:
        raise ValueError(f"windows need at least {2 * _GRAM} words")

    def cut(text: bytes, start: np.ndarray, count: np.ndarray) -> dict:
        words = text.split()
        a, b = (x.tolist() for x in covered(start, count, length, len(words))) if len(start) else ([], [])
        kept = [w for i, j in zip([0, *b], [*a, len(words)]) for w in words[i:j]]
        return {"n_words": len(words), "n_removed": len(words) - len(kept),
                "spans": [{"start": i, "end": j} for i, j in zip(a, b)], "kept": b" ".join(kept).decode("utf-8", "replace")}

    method = Method(_read(length), _cut(length), _load(length), _judge(length))
    return without_windows(docs, repeated_windows(docs.select("doc_id", "text"), method, part_bytes), cut, RESULT, out)
