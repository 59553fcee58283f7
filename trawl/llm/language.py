"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Trained with follow-the-regularised-leader (FTRL-proximal) under an elastic-net penalty, then
calibrated with a temperature on documents that training has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDERS, BUCKETS = 3, 1 << 16
UNKNOWN = "und"
_CHUNK = 1 << 20
_SCALE = 30.0


def grams(text: str) -> np.ndarray:
    """Hashed character n-grams (1 to 3 characters) of a lower-cased text, repeats included."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    found, code = [], np.zeros(len(chars), np.uint64)
    for n in range(1, ORDERS + 1):
        code = (code[:len(chars) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + chars[n - 1:] + np.uint64(n)) if len(chars) >= n else code[:0]
        found.append(((code * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype(np.int64))
    return np.concatenate(found)


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray       # one row per bucket, inverse document frequency included
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability; ``und`` and 0 without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total, count = np.zeros(len(self.languages)), 0
        for i in range(0, len(text), _CHUNK):
            found = grams(text[i:i + _CHUNK])
            total += self.weights[found].sum(axis=0, dtype=np.float64)
            count += len(found)
        p = softmax(_SCALE * total / count / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 4, alpha: float = 0.3,
             beta: float = 1.0, l1: float = 0.01, l2: float = 0.01) -> np.ndarray:
    """Weights from rows of (bucket indices, values, class)."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(at):
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(10)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x, label = rows[i]
            w = weights(at)
            miss = softmax(x @ w)
            miss[label] -= 1
            g = np.outer(x, miss)
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(slice(None))


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """How many rows of ``docs`` have a text, and how many of these hold each n-gram bucket."""
    def spread(batches):
        rows, seen = 0, np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                held = np.zeros(BUCKETS, bool)
                for i in range(0, len(text), _CHUNK):
                    held[grams(text[i:i + _CHUNK])] = True
                seen += held
                rows += 1
        yield pa.record_batch({"at": np.arange(-1, BUCKETS), "n": np.concatenate([[rows], seen])})

    counts = (docs.where("text is not null").select("text").mapInArrow(spread, "at long, n long")
              .groupBy("at").agg(F.sum("n").alias("n")).toArrow())             # one row for each bucket
    total = np.zeros(BUCKETS + 1, np.int64)
    total[counts["at"].to_numpy() + 1] = counts["n"].to_numpy()
    return int(total[0]), total[1:]


def train(labelled: DataFrame, rows_per_language: int = 500) -> Model:
    """Fit on about ``rows_per_language`` whole documents of each language of ``labelled`` (doc_id, text, lang).

    Documents are chosen by hash, and a language with fewer gives all it has.  Document frequencies come
    from all rows.  Rows without a text or language are left out; empty texts teach nothing.  The executors
    count the n-grams; only these counts, bounded by the sample, reach the driver.
    """
    labelled = labelled.where("text is not null and lang is not null")
    shares = labelled.groupBy("lang").agg((1 + F.floor(F.count(F.lit(1)) / rows_per_language)).alias("share"))

    def counted(batches):
        for batch in batches:
            found = [np.unique(grams(t), return_counts=True) for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"lang": batch.column("lang"), "at": pa.array([f[0].astype(np.int32) for f in found], pa.list_(pa.int32())),
                                   "n": pa.array([f[1].astype(np.int32) for f in found], pa.list_(pa.int32()))})

    sample = (labelled.select("doc_id", "text", "lang").join(F.broadcast(shares), "lang")      # one row for each language
              .where(F.pmod(F.xxhash64("doc_id", "text"), F.col("share")) == 0).select("text", "lang"))
    rows = sample.mapInArrow(counted, "lang string, at array<int>, n array<int>").toArrow()
    data = sorted(((lang, at.values.to_numpy(), n.values.to_numpy()) for lang, at, n in zip(
        rows["lang"].to_pylist(), rows["at"], rows["n"]) if len(at.values)), key=lambda r: (r[0], r[1].tobytes()))
    languages = sorted({r[0] for r in data})
    if not data:
        return Model([], np.zeros((BUCKETS, 0), np.float32), 1.0)
    total, seen = document_frequencies(labelled)
    idf = np.log((1 + total) / (1 + seen)) + 1
    rows = [(at, _SCALE * n / n.sum() * idf[at], languages.index(lang)) for lang, at, n in data]
    held, rest = rows[::10], [r for i, r in enumerate(rows) if i % 10]
    weights = fit_ftrl(rest or held, len(languages))
    logits, labels = np.array([x @ weights[at] for at, x, _ in held]), np.array([r[2] for r in held])
    loss = lambda t: -np.log(np.maximum(softmax(logits / t)[np.arange(len(held)), labels], 1e-12)).mean()
    return Model(languages, (weights * idf[:, None]).astype(np.float32), min(np.geomspace(0.2, 5, 33), key=loss))


def identify(docs: DataFrame, model: Model, text: str = "text", out: str = "language") -> DataFrame:
    """Add ``out``: lang and score of each whole text.  An existing column ``out`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          names=["lang", "score"])
    return docs.withColumn(out, predicted(F.col(text)))
