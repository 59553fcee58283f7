"""Score texts with a hashed maximum-entropy language model on top of exact word counts.

A token's probability is P(class | context) * P(cell | class, context) * P(token | cell).  The
first two are softmaxes over hashed features: the word before, the one before that (a skip), and
both.  The last is the token's share of its cell by smoothed counts over all training documents.
Classes and cells are ranges of the token's hash, so the softmaxes have a fixed size while the
vocabulary grows with the corpus.  Training passes average what tasks learn from their documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.llm.repeated_passages import words_of
from trawl.llm.storage import stored
from trawl.llm.words import LOWER

SIDE, ROWS = 32, 1 << 13        # classes, and cells in each; rows of each weight table
SMOOTHING = 0.1
_END = np.uint64(0x51ED270B9D6C2A3F)
_BATCH = 1 << 13
_SAFE = 80                      # sums of so large powers of e still fit a float
_SHORT = 8
_COLUMNS = [f"w{i}" for i in range(SIDE)]


def sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each closed by an end token, and where each text starts."""
    split = [t.translate(LOWER).split() for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in split])]).astype(np.int64)
    tokens = np.full(starts[-1], _END)
    inner = np.ones(len(tokens), bool)
    inner[starts[1:] - 1] = False
    tokens[inner] = words_of(b"".join(b" ".join(w) + b" " for w in split if w), 1).hashes[:int(inner.sum())]
    return tokens, starts


def cells(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (tokens >> np.uint64(59)).astype(np.int64), ((tokens >> np.uint64(54)) & np.uint64(31)).astype(np.int64)


def features(tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the weight table for the class (3 and a constant) and for the cell (2 and a constant)."""
    before, skip = np.concatenate([[_END], tokens[:-1]]), np.concatenate([[_END, _END], tokens[:-2]])[:len(tokens)]
    second = starts[:-1] + 1
    skip[starts[:-1]] = _END
    skip[second[second < starts[1:]]] = _END
    group = cells(tokens)[0].astype(np.uint64)

    def row(x, kind):
        x = (x ^ np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
        return ((x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(51)).astype(np.int64)
    first = np.stack([row(before, 1), row(skip, 2), row(before * np.uint64(3) ^ skip, 3), np.zeros(len(tokens), np.int64)])
    inside = np.stack([row(before + group * np.uint64(0xA24BAED4963EE407), 4), row(skip + group * np.uint64(0x9FB21C651E98DF25), 5),
                       row(group, 6)])
    return first, inside + ROWS


def _chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    x = weights.take(rows[0], axis=0)
    for r in rows[1:]:
        x += weights.take(r, axis=0)
    if max(x.max(), -x.min()) > _SAFE:
        x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def context_gain(weights: np.ndarray, cell_chance: np.ndarray, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per token, log10 of its cell's probability in context over that without."""
    group, cell = cells(tokens)
    rows, out = features(tokens, starts), np.empty(len(tokens))
    for i in range(0, len(tokens), _BATCH):
        part = slice(i, i + _BATCH)
        at = np.arange(len(tokens[part]))
        p = _chances(weights, rows[0][:, part])[at, group[part]].astype(np.float64) * _chances(weights, rows[1][:, part])[at, cell[part]]
        out[part] = np.log10(np.maximum(p, 1e-30)) - np.log10(cell_chance[group[part], cell[part]])
    return out


def _sums(values: np.ndarray, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values in each run of ``order``; runs start at ``first``, and most are short."""
    size = np.diff(first, append=len(order))
    out = values.take(order[first], axis=0)
    more = np.flatnonzero((size > 1) & (size <= _SHORT))
    for k in range(1, _SHORT):
        out[more] += values.take(order[first[more] + k], axis=0)
        more = more[size[more] > k + 1]
    for i in np.flatnonzero(size > _SHORT):
        out[i] = values.take(order[first[i]:first[i] + size[i]], axis=0).sum(axis=0)
    return out


def learn(weights: np.ndarray, squares: np.ndarray, tokens: np.ndarray, starts: np.ndarray, rate: float) -> None:
    """One pass of adaptive gradient steps over the tokens, in place."""
    tables = list(zip(features(tokens, starts), cells(tokens)))
    for i in range(0, len(tokens), _BATCH):
        part = slice(i, i + _BATCH)
        for rows, target in tables:
            miss = -_chances(weights, rows[:, part])
            miss[np.arange(len(miss)), target[part]] += 1
            for r in rows[:, part].astype(np.uint16):    # short integers sort in linear time
                order = np.argsort(r, kind="stable")
                ordered = r[order]
                first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
                at, step = ordered[first], _sums(miss, order, first)
                square = squares[at] + (step * step).mean(axis=1)
                squares[at] = square
                weights[at] += step * (rate / np.sqrt(square))[:, None]


def without_context(cell_chance: np.ndarray) -> np.ndarray:
    """Weights that give every cell its overall probability, whatever the context."""
    weights = np.zeros((2 * ROWS, SIDE), np.float32)
    one_each = np.arange(SIDE, dtype=np.uint64) << np.uint64(59)
    weights[features(one_each, np.array([0, SIDE]))[1][2]] = np.log(cell_chance / cell_chance.sum(axis=1, keepdims=True))
    weights[0] = np.log(cell_chance.sum(axis=1))
    return weights


def train(texts: DataFrame, cell_chance: np.ndarray, passes: int = 2, rate: float = 0.05) -> np.ndarray:
    """Weights learnt from all ``texts`` (text); averaged over the tasks after each pass."""
    spark = texts.sparkSession
    weights = without_context(cell_chance)
    for _ in range(passes):
        shared = spark.sparkContext.broadcast(weights)

        def learnt(batches):
            own, squares = shared.value.copy(), np.full(2 * ROWS, 1.0, np.float32)
            for batch in batches:
                tokens, starts = sequences(batch.column(0).to_pylist())
                learn(own, squares, tokens, starts, rate)
            touched = np.flatnonzero(squares > 1.0)
            yield pa.record_batch([pa.array(touched.astype(np.int32)), *[pa.array(own[touched, i]) for i in range(SIDE)]], ["row", *_COLUMNS])

        schema = ", ".join(["row int", *[f"{c} float" for c in _COLUMNS]])
        mean = texts.mapInArrow(learnt, schema).groupBy("row").agg(*[F.avg(c).alias(c) for c in _COLUMNS]).toArrow()
        weights = weights.copy()
        weights[mean["row"].to_numpy()] = np.stack([mean[c].to_numpy() for c in _COLUMNS], axis=1) if len(mean) else 0
    return weights


@dataclass
class Scorer:
    weights: np.ndarray
    cell_chance: np.ndarray
    common: np.ndarray           # hashes of the most frequent tokens, ordered
    counts: np.ndarray
    total: int
    types: int

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + SMOOTHING) / (self.total + SMOOTHING * (self.types + 1)))


def score(docs: DataFrame, training: str, common: int = 1 << 16) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of each text.

    ``docs`` has doc_id (integer key), text and the boolean ``training``, which says what to learn
    from.  Null texts are empty and consist of an end token.  Counts of the ``common`` most
    frequent tokens go to every task; all others are joined.  Scores are log10 probabilities.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), training)

    def counted(batches):
        for batch in batches:
            found, n = np.unique(sequences(batch.column(0).to_pylist())[0], return_counts=True)
            yield pa.record_batch({"token": pa.array(found.view(np.int64)), "n": pa.array(n.astype(np.int64))})

    learnt_from = texts.where(F.col(training))
    counts = stored(learnt_from.select("text").mapInArrow(counted, "token long, n long").groupBy("token").agg(F.sum("n").alias("count")), "token_counts")
    sums = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    cell = F.shiftrightunsigned("token", 54).cast("int")
    by_cell = counts.groupBy(cell.alias("cell")).agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("types")).collect()
    mass = np.full(SIDE * SIDE, SMOOTHING / SIDE**2)
    for r in by_cell:
        mass[r["cell"]] += r["n"] + SMOOTHING * r["types"]
    cell_chance = (mass / mass.sum()).reshape(SIDE, SIDE)
    top = counts.orderBy(F.desc("count"), "token").limit(common).toArrow()
    hashes = top["token"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    shared = spark.sparkContext.broadcast(Scorer(
        train(learnt_from.select("text"), cell_chance), cell_chance, hashes[order],
        top["count"].to_numpy()[order], sums[0], sums[1]))

    def scored(batches):
        model = shared.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            tokens, starts = sequences(batch.column(1).to_pylist())
            if not len(ids):
                continue
            gain = context_gain(model.weights, model.cell_chance, tokens, starts)
            at = np.minimum(np.searchsorted(model.common, tokens), max(len(model.common) - 1, 0))
            known = model.common[at] == tokens if len(model.common) else np.zeros(len(tokens), bool)
            base = np.where(known, model.base(model.counts[at]), 0.0) if len(model.common) else np.zeros(len(tokens))
            add = lambda x: np.add.reduceat(x, starts[:-1])
            doc = np.repeat(ids, np.diff(starts))[~known]
            rest, size = tokens[~known].view(np.int64), len(ids)
            none = np.zeros(len(rest))
            yield pa.record_batch({
                "doc_id": pa.array(np.concatenate([ids, doc])), "token": pa.array(np.concatenate([ids, rest])),
                "n": pa.array(np.concatenate([np.diff(starts), np.zeros(len(rest), np.int64)])),
                "known": pa.array(np.concatenate([add(known.astype(np.int64)), np.zeros(len(rest), np.int64)])),
                "base": pa.array(np.concatenate([add(base), none])), "gain": pa.array(np.concatenate([add(gain), none])),
                "open": pa.array(np.concatenate([np.zeros(size, bool), np.ones(len(rest), bool)]))})

    parts = texts.select("doc_id", "text").mapInArrow(
        scored, "doc_id long, token long, n long, known long, base double, gain double, open boolean")
    joined = parts.join(counts, "token", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    base = F.when(F.col("open"), F.log10((F.col("count") + SMOOTHING) / F.lit(sums[0] + SMOOTHING * (sums[1] + 1)))).otherwise(F.col("base"))
    known = F.when(F.col("open"), (F.col("count") > 0).cast("long")).otherwise(F.col("known"))
    return (joined.groupBy("doc_id").agg(F.sum("n").alias("n_tokens"), F.sum(known).alias("n_known"), F.sum(base).alias("base_score"), F.sum("gain").alias("gain"))
            .select("doc_id", "n_tokens", "n_known", F.lit(int(sums[0])).cast("long").alias("train_tokens"), "base_score",
                    (F.col("base_score") + F.col("gain")).alias("score")))
