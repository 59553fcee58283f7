"""Mix sources to target weights: how many copies of each document a training mix takes.

Every source gets a target in words.  A document's expected copies are target / source size; the
whole part is taken outright, the rest is a fraction that pivotal rounding makes 0 or 1: two
fractional documents exchange words at random, without changing their sum, until one of them is
whole.  Each group of documents ends with at most one fractional document; these residuals meet
in further groups, level by level, until one is left per source.  So a source's taken words miss
its target by less than one document, and every document keeps its expected copies.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.llm.storage import parts, stored
from trawl.llm.words import word_count

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST = 2.0
_EPS = 1e-9


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> dict[str | None, float]:
    """Target words per source: ``share`` of all words by weight, at most ``most`` times a source.

    Sources take the weights in code-point order, null last.  What a capped source leaves is
    shared by weight among the others until none exceeds its cap.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_sources, targets = share * sum(sizes.values()), set(names), {}
    while open_sources:
        unit = left / sum(weight[s] for s in names if s in open_sources)
        full = [s for s in names if s in open_sources and unit * weight[s] >= most * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_sources}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
            open_sources.discard(s)
    return targets


def round_pivotal(sizes: list[float], fractions: list[float], draw: random.Random) -> tuple[list[float], int]:
    """Make all fractions but one 0 or 1, keeping sum(size * fraction); gives the other's place or -1."""
    out, held = list(fractions), -1
    for i, size in enumerate(sizes):
        if not _EPS < out[i] < 1 - _EPS:
            out[i] = float(round(out[i]))
            continue
        if held < 0:
            held = i
            continue
        other = sizes[held]
        up = min(size * (1 - out[i]), other * out[held])     # words that can move to i
        down = min(size * out[i], other * (1 - out[held]))   # words that can move from i
        moved = up if draw.random() * (up + down) < down else -down
        out[i] += moved / size
        out[held] -= moved / other
        if _EPS < out[i] < 1 - _EPS:
            out[held], held = float(round(out[held])), i
        else:
            out[i] = float(round(out[i]))
            if not _EPS < out[held] < 1 - _EPS:
                out[held], held = float(round(out[held])), -1
    return out, held


def _rounded(last: bool, seed: int):
    def group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # large documents first, so that the residual that is passed on is a small one
        rows = rows.sort_values(["mass", "item"], ascending=[False, True], kind="stable")
        draw = random.Random(f"{seed}/{key}")
        fractions, held = round_pivotal(rows["mass"].tolist(), rows["fraction"].tolist(), draw)
        if last and held >= 0:
            fractions[held], held = float(draw.random() < fractions[held]), -1
        rows["fraction"] = fractions
        rows["open"] = [i == held for i in range(len(rows))]
        return rows
    return group


def copies(items: DataFrame, seed: int = 7, rows_per_group: int = 20_000, fan_in: int = 1_000) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to ``items``: rows of (item, source, size, rows).

    ``item`` is a stable long key and ``rows`` the number of equal rows it stands for, which all
    get the same copies.  Items of size 0 weigh nothing and are kept once.  The totals come to the
    driver, one row per source.  The outcome depends on the items and the seed alone.
    """
    spark = items.sparkSession
    items = stored(items, "mix_items")
    sums = items.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("s"), F.count(F.lit(1)).alias("n")).collect()
    sizes = {r["source"]: r["s"] for r in sums}
    targets = source_targets(sizes)
    table = spark.createDataFrame([(s, sizes[s], float(targets[s])) for s in sizes],
                                  "source string, source_size long, target double")
    groups = parts(sum(r["n"] for r in sums), rows_per_group)
    share = F.col("target") / F.col("source_size")
    joined = (items.withColumnRenamed("source", "_source")
              .join(table, F.col("_source").eqNullSafe(F.col("source"))).drop("_source"))
    weighed = joined.where("size > 0").withColumns({
        "whole": F.floor(share).cast("int"), "fraction": share - F.floor(share),
        "mass": (F.col("size") * F.col("rows")).cast("double"),
        "bin": F.pmod("item", F.lit(groups)), "open": F.lit(True)})
    done = [joined.where("size = 0").withColumn("copies", F.lit(1))]
    while True:
        last = groups == 1
        level = stored(weighed.groupBy("source", "bin").applyInPandas(_rounded(last, seed), weighed.schema), "mix_level")
        done.append(level.where("not open")
                    .withColumn("copies", F.col("whole") + F.round("fraction").cast("int")))
        if last:
            break
        groups = parts(groups - 1, fan_in)
        weighed = level.where("open").withColumn("bin", F.pmod("bin", F.lit(groups)))
    columns = joined.columns
    result = done[0].select(*columns, "copies")
    for d in done[1:]:
        result = result.select(*columns, "copies").union(d.select(*columns, "copies"))
    return result


def mix_items(docs: DataFrame) -> DataFrame:
    """One item per distinct (doc_id, source, text), with its size in words and its number of rows."""
    text_hash = F.xxhash64(F.col("doc_id"), F.col("source"), F.col("text"))
    return (docs.select(F.col("doc_id"), F.col("source"), text_hash.alias("item"),
                        word_count(F.col("text")).alias("size"))
            .groupBy("doc_id", "source", "item", "size").agg(F.count(F.lit(1)).alias("rows")))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, columns unchanged.

    Null and empty texts have no words and stay once; an empty table stays empty.
    """
    taken = copies(mix_items(docs)).select(F.col("item").alias("_item"), F.col("copies").alias("_copies")).where("_copies > 0")
    keyed = docs.withColumn("_item", F.xxhash64(F.col("doc_id"), F.col("source"), F.col("text")))
    return (keyed.join(taken, "_item")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))
