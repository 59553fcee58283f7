"""SentencePiece encoding and decoding of merge-type (BPE) models, with a table of prefixes.

The encoding of every prefix of a text has one last piece, and what precedes that piece is again the
encoding of a prefix.  So a text is read once: an automaton reports the pieces that end at each
character, and the last piece there is the one that can stand behind the last piece of the prefix it
leaves.  Two pieces can stand side by side if merging their joined characters gives these two pieces
back.  Following the table from the end of the text gives the ids backwards.
"""

from __future__ import annotations

import re
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Texts fall apart into these units if no piece has a space behind another character.
_UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Units and pairs remembered in each Python worker.  A full memory of units becomes the older one, from which
#: units that come again return; so common words stay.
_REMEMBERED = 1 << 18


class Pieces:
    """A merge-type model: characters merge into the best-scored piece first, the leftmost of equal ones.

    Models with user-defined pieces, which the library cuts out before merging, are not covered.
    """

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = self.library.get_piece_size()
        names = [self.library.id_to_piece(i) for i in range(size)]
        byte = {i: int(names[i][1:-1], 16) for i in range(size) if self.library.is_byte(i)}
        unknown = self.library.unk_id()
        plain = [i for i in range(size) if i not in byte and i != unknown and not self.library.is_control(i)]
        self.ids = {names[i]: i for i in plain}
        self.scores = {names[i]: self.library.get_score(i) for i in plain}
        self.byte_ids = [i for i, _ in sorted(byte.items(), key=lambda b: b[1])] or None
        self.unknown = unknown
        self.bytes = [b""] * size
        for i in plain:
            self.bytes[i] = names[i].replace(SPACE, " ").encode()
        for i, value in byte.items():
            self.bytes[i] = bytes([value])
        self.bytes[unknown] = " ⁇ ".encode()   # how the library writes an unknown character
        self.splits = not any(SPACE in name.lstrip(SPACE) for name in self.ids)
        self._units: dict[str, list[int]] = {}
        self._older_units: dict[str, list[int]] = {}
        self._pairs: dict[tuple[str, str], bool] = {}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds the pieces that end at each character of a text."""
        found = ahocorasick.Automaton()
        for name in self.ids:
            if self.merged(name) == [name]:      # other pieces never come out of merging
                found.add_word(name, name)
        found.make_automaton()
        return found

    def merged(self, text: str) -> list[str]:
        """The definition of the encoding, for short strings: merge the best pair until none is left."""
        parts = list(text)
        while True:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether the encoding of the two joined pieces is these two; remembered."""
        if len(self._pairs) >= 2 * _REMEMBERED:
            self._pairs.clear()
        fits = self._pairs[left, right] = self.merged(left + right) == [left, right]
        return fits

    def last_pieces(self, text: str) -> list[str]:
        """For each prefix, the last piece of its encoding; at 0 nothing."""
        last, done, pairs = [""], 0, self._pairs
        for end, piece in self.automaton.iter(text):   # at each end the longest piece comes first
            if done > end:
                continue
            while done < end:                          # characters without a piece stand alone
                last.append(text[done])
                done += 1
            before = last[end + 1 - len(piece)]
            fits = pairs.get((before, piece)) if before else True
            if fits is None:
                fits = self.compatible(before, piece)
            if fits:
                last.append(piece)
                done += 1
        last.extend(text[done:])
        return last

    def unit_ids(self, text: str) -> list[int]:
        last, at, found, known = self.last_pieces(text), len(text), [], self.ids.get
        while at:
            piece = last[at]
            at -= len(piece)
            i = known(piece)
            if i is not None:
                found.append(i)
            elif self.byte_ids:
                found.extend(self.byte_ids[b] for b in reversed(piece.encode()))
            elif not found or found[-1] != self.unknown:   # neighbouring unknown characters are one
                found.append(self.unknown)
        found.reverse()
        return found

    def encode(self, text: str | None) -> list[int]:
        """The ids of a text; none for null and empty texts."""
        normal = self.library.normalize(text) if text else ""
        found, units = [], self._units
        for unit in _UNIT.findall(normal) if self.splits else [normal]:
            ids = units.get(unit)
            if ids is None:
                ids = self._older_units.get(unit)
                if ids is None:
                    ids = self.unit_ids(unit)
                if len(unit) < 64:
                    units[unit] = ids
                    if len(units) >= _REMEMBERED:
                        self._older_units, self._units = units, {}
                        units = self._units
            found += ids
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of the ids that ``encode`` gives, without the space that encoding puts in front."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def load(model_file: str) -> Pieces:
    """The model of a file, built once in each Python worker."""
    return Pieces(model_file)


def encode(docs: DataFrame, model_file: str, text: str = "text", out: str = "ids") -> DataFrame:
    """Add ``out``, the piece ids of each whole text; empty for null and empty texts.

    ``model_file`` must be readable on every executor.  An existing column ``out`` is replaced.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        pieces = load(model_file)
        return pa.array([np.array(pieces.encode(t.as_py()), np.int32) for t in texts], pa.list_(pa.int32()))
    return docs.withColumn(out, ids(F.col(text)))


def decode(rows: DataFrame, model_file: str, ids: str = "ids", out: str = "text") -> DataFrame:
    """Add ``out``, the text of each list of ids; null for null.  An existing column ``out`` is replaced."""
    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        pieces = load(model_file)
        return pa.array([pieces.decode(found.values.to_numpy().tolist()) if found.is_valid else None for found in lists], pa.string())
    given = F.when(F.col(ids).isNotNull(), F.col(ids))   # Spark would run a function directly inside another one twice
    return rows.withColumn(out, texts(given))
