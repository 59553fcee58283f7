"""Remove byte strings that an earlier document already has, by sorting suffixes.

Suffixes go to tasks by ranges of their anchor token.  Each task orders its suffixes by multikey
quicksort, eight bytes at a time, going deeper only where they are still tied; suffixes tied over
the whole length are equal strings, and all but those of the smallest document go.  Whole passages
are compared first, so copies are settled without looking at their single suffixes.  Equal strings
share their anchor, so no range boundary ever parts them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trawl.llm.passages import (Method, Passages, by_anchor, covered, find_passages, mixed, repeated_windows, shared_anchors, spread,
                                without_windows)

LENGTH, _GRAM = 50, 12
_PAD = b"\0" * 64
RESULT = pa.struct([("n_removed", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    ("kept", pa.binary())])


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each place, as one big number."""
    return np.ndarray((len(data) - 7,), ">u8", buffer=data, strides=(1,))


def _grams(data: np.ndarray):
    lead = np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
    rest = np.ndarray((len(data) - 11,), "<u4", buffer=data, offset=8, strides=(1,))
    return lambda a, b: mixed(lead[a:b] ^ mixed(rest[a:b].astype(np.uint64)))


def _buffer(texts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join([*texts, _PAD]), np.uint8)


def _read(length: int):
    def read(ids: np.ndarray, texts: list[bytes]) -> Passages:
        data = _buffer(texts)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        return find_passages(ids, bounds, data, _grams(data), length, _GRAM)
    return read


def _cut(length: int):
    return lambda rows: rows.tokens[spread(rows.at, rows.count + length - 1)].tobytes()


def _load(length: int):
    def load(doc, start, count, pieces: list[bytes]) -> Passages:
        data = _buffer(pieces)
        sizes = count + length - 1
        at = np.cumsum(sizes) - sizes
        anchor, grams = np.empty(len(at), np.uint64), _grams(data)
        step = 4096   # passages at a time: their hashes need eight times their bytes
        for i in range(0, len(at), step):
            own = at[i:i + step]
            end = own[-1] + sizes[min(i + step, len(at)) - 1]
            low = grams(own[0], end - _GRAM + 1)
            # runs that cross into the next passage do not count
            for k in range(1, _GRAM):
                low[own[1:] - own[0] - k] = np.uint64(2**64 - 1)
            anchor[i:i + step] = np.minimum.reduceat(low, own - own[0])
        return Passages(doc, start, count, anchor, at, data)
    return load


def tied(keys: list, sizes: np.ndarray, at: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort of the strings of ``sizes`` bytes at ``at``: (items, group) of equal ones.

    ``keys`` are values to order by before the bytes; items that tie with no other drop out.
    """
    items, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    found, level, groups = [(np.zeros(0, np.int64),) * 2], -len(keys), 0
    while len(items):
        if level >= 0:
            whole = 8 * level >= sizes[items]
            if whole.any():
                found.append((items[whole], group[whole] + groups))
                groups += int(group.max()) + 1
                items, group = items[~whole], group[~whole]
                if not len(items):
                    break
            # the last eight bytes may overlap those before: equal strings stay equal
            key = words[at[items] + np.minimum(8 * level, sizes[items] - 8)].astype(np.uint64)
        else:
            key = keys[level][items]
        order = np.lexsort((key, group)) if group[-1] or group[0] else np.argsort(key)
        items, group, key = items[order], group[order], key[order]
        new = np.ones(len(items), bool)
        new[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        group = np.cumsum(new) - 1
        more = np.bincount(group)[group] > 1
        items, group = items[more], group[more]
        level += 1
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _first_doc(doc: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The smallest document of each item's group."""
    low = np.full(int(group.max(initial=-1)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(low, group, doc)
    return low[group]


def _judge(length: int):
    def judge(rows: Passages) -> tuple[np.ndarray, np.ndarray]:
        base = np.cumsum(rows.count) - rows.count
        gone = np.zeros(int(rows.count.sum()), bool)
        words = _words(rows.tokens)
        for live in by_anchor(rows, shared_anchors(rows, np.arange(len(rows.doc)))):
            some = rows.take(live)
            items, group = tied([some.anchor, some.count], some.count + length - 1, some.at, words)
            copies = items[some.doc[items] > _first_doc(some.doc[items], group)]
            gone[spread(base[live[copies]], rows.count[live[copies]])] = True
            live = shared_anchors(rows, np.delete(live, copies))
            some = rows.take(live)
            at, doc = spread(some.at, some.count), np.repeat(some.doc, some.count)
            place = spread(base[live], some.count)
            items, group = tied([], np.full(len(at), length), at, words)
            gone[place[items[doc[items] > _first_doc(doc[items], group)]]] = True
        return gone, ~gone
    return judge


def remove_earlier_strings(docs: DataFrame, length: int = LENGTH, out: str = "removal",
                           part_bytes: int = 6 << 20) -> DataFrame:
    """Add ``out``: n_removed, the removed spans (bytes) and the kept bytes of each text.

    A byte goes if any string of ``length`` bytes over it also starts in a document with a smaller
    doc_id; overlaps count, and removal never changes what others are compared with.  doc_id is an
    integer key; rows that repeat one count as one document.  Null texts are empty, and shorter
    texts stay whole.  An existing column ``out`` is replaced.
    """
    if length < 2 * _GRAM:
        raise ValueError(f"strings need at least {2 * _GRAM} bytes")

    def cut(text: bytes, start: np.ndarray, count: np.ndarray) -> dict:
        if not len(start):
            return {"n_removed": 0, "spans": [], "kept": text}
        a, b = covered(start, count, length, len(text))
        kept = b"".join(text[i:j] for i, j in zip([0, *b.tolist()], [*a.tolist(), len(text)]))
        return {"n_removed": len(text) - len(kept), "spans": [{"start": i, "end": j} for i, j in zip(a.tolist(), b.tolist())], "kept": kept}

    method = Method(_read(length), _cut(length), _load(length), _judge(length))
    return without_windows(docs, repeated_windows(docs.select("doc_id", "text"), method, part_bytes), cut, RESULT, out)
