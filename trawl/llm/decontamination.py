"""Find benchmark questions and answers inside training documents.

All passages of the benchmark (windows of consecutive words, or a whole item that is shorter)
form one Aho-Corasick automaton; every document runs through it once, in normalised form.  Hits
come back as spans of the original text.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are runs of 0-9, letters and anything beyond ASCII.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = re.compile(f"[^{_SEPARATORS}]+")
_NORMAL = bytes(ord(" ") if re.match(f"[{_SEPARATORS}]", chr(b)) else b + 32 if 65 <= b <= 90 else b for b in range(128)
                ) + bytes(range(128, 256))

RESULT = "n_words long, n_hit long, spans array<struct<start:int,end:int>>, items array<string>"


def normal_words(text: str | None) -> list[bytes]:
    """Lower-cased words (A-Z only) as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()


def _padded(words: list[bytes]) -> str:
    # one character per byte: the automaton compares bytes, and the blanks keep words whole
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def passages(items: list[tuple[str, str | None]], window: int) -> dict[str, tuple[int, list[str]]]:
    """Every window of every item: its padded text -> (number of words, items that hold it)."""
    found: dict[str, tuple[int, list[str]]] = {}
    for item, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            holders = found.setdefault(_padded(part), (len(part), []))[1]
            if item not in holders[-1:]:
                holders.append(item)
    return found


def automaton(found: dict[str, tuple[int, list[str]]]) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for text, value in found.items():
        machine.add_word(text, value)
    if found:
        machine.make_automaton()
    return machine


def scan(machine: ahocorasick.Automaton, text: str | None) -> dict:
    """Words, words inside any passage, their spans in ``text`` and the items found."""
    words = normal_words(text)
    result = {"n_words": len(words), "n_hit": 0, "spans": [], "items": []}
    hits = list(machine.iter(_padded(words))) if words and len(machine) else []
    if not hits:
        return result
    blanks = np.cumsum([0] + [len(w) + 1 for w in words])   # where each word's leading blank is
    ends = np.searchsorted(blanks, [end for end, _ in hits])
    sizes = np.array([size for _, (size, _) in hits])
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, ends - sizes, 1)
    np.add.at(edges, ends, -1)
    inside = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    places = [m.span() for m in _WORD.finditer(text)]
    result["n_hit"] = int(inside.sum())
    result["spans"] = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(turns[::2], turns[1::2])]
    result["items"] = sorted({item for _, (_, holders) in hits for item in holders})
    return result


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", out: str = "benchmark_hits",
                   window: int = 10, max_bytes: int = 64 << 20) -> DataFrame:
    """Add ``out``: a struct of n_words, n_hit, spans (characters of the text) and items.

    ``benchmark`` has item_id and text.  It goes to every task whole, so it may hold at most
    ``max_bytes`` of text; a larger one raises an error and is to be scanned in parts.  Null and
    empty texts have no words and no hits; an empty benchmark hits nothing; an existing column
    ``out`` is replaced.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"the benchmark holds {size} bytes of text, more than {max_bytes}: scan it in parts")
    items = [(r[0], r[1]) for r in benchmark.select(F.col("item_id").cast("string"), "text")
             .where("item_id is not null").distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast(passages(items, window))

    @F.arrow_udf(RESULT)
    def hits(texts: pa.Array) -> pa.Array:
        machine = _automaton_of(shared)
        return pa.array([scan(machine, t) for t in texts.to_pylist()], pa.struct([
            ("n_words", pa.int64()), ("n_hit", pa.int64()),
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ("items", pa.list_(pa.string()))]))

    return docs.withColumn(out, hits(F.col(text)))


_built: dict[int, ahocorasick.Automaton] = {}


def _automaton_of(shared) -> ahocorasick.Automaton:
    """The automaton of a broadcast benchmark, built once in each worker process."""
    passages_found = shared.value
    if id(passages_found) not in _built:
        _built.clear()
        _built[id(passages_found)] = automaton(passages_found)
    return _built[id(passages_found)]
