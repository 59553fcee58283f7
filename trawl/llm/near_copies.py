"""Near copies by SimHash: fingerprints that differ in few bits belong together.

Fingerprints within ``radius`` bits agree in at least one of radius + 1 blocks, so only those that
share a block meet.  There they are compared exactly, tile against tile, with exclusive-or and bit
counts; tiles whose numbers of set bits differ by more than the radius are skipped.  Each bucket
returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.llm.storage import parts, stored
from trawl.llm.words import LOWER
from trawl.operators.graph import components

SHINGLE, RADIUS = 3, 2
_SEED = 42
_CHUNK = 1 << 16
_TILE = 1024


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash over the word shingles of a text, as a signed integer; 0 without words."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _CHUNK):
        part = words[at:at + _CHUNK + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), _SEED) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the SimHash of each text as a long."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())
    return docs.withColumn(out, of(F.col(text)))


def forest(a: np.ndarray, b: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as links a-b do, at most one per node."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[a], root[b])
        if (root[a] == root[b]).all():
            break
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(nodes))
    return moved, root[moved]


def tile_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints (unsigned, ordered by number of set bits) within the radius."""
    bits = np.bitwise_count(prints)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(prints), _TILE):
        for j in range(i, len(prints), _TILE):
            if int(bits[j]) - int(bits[min(i + _TILE, len(bits)) - 1]) > radius:
                break
            near = np.bitwise_count(prints[i:i + _TILE, None] ^ prints[None, j:j + _TILE]) <= radius
            x, y = np.nonzero(np.triu(near, 1) if i == j else near)
            if len(x) > _TILE:
                side = near.shape[0]
                x, y = forest(x, y + (0 if i == j else side), side + near.shape[1])
                over = lambda v: np.where(v < side, v + i, v - side + j)
                a.append(over(x)), b.append(over(y))
            else:
                a.append(x + i), b.append(y + j)
    return np.concatenate(a), np.concatenate(b)


def _bucket_links(radius: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["print"].to_numpy().astype(np.int64).view(np.uint64)
        bucket = rows["bucket"].to_numpy()
        order = np.lexsort((np.bitwise_count(prints), bucket))
        prints, bucket = prints[order], bucket[order]
        edges = np.concatenate([[0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(bucket)]])
        found = [(np.zeros(0, np.uint64),) * 2]
        for start, end in zip(edges[:-1], edges[1:]):
            if end - start > 1:
                part = prints[start:end]
                a, b = tile_links(part, radius)
                if len(a) >= len(part):
                    a, b = forest(a, b, len(part))
                found.append((part[a], part[b]))
        return pd.DataFrame({name: np.concatenate([f[i] for f in found]).view(np.int64) for i, name in enumerate("ab")})
    return links


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, rows_per_task: int = 50_000,
                      bucket_rows: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints ``print`` within ``radius`` bits.

    A bucket of more than ``bucket_rows`` fingerprints is cut into slices, and each pair of slices
    is a bucket of its own, so no task compares a large bucket alone.
    """
    blocks = radius + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keyed = prints.select("print", F.posexplode(F.array(*[
        F.shiftrightunsigned(F.shiftleft("print", 64 - high), 64 - high + low) for low, high in zip(edges, edges[1:])
    ])).alias("block", "key")).withColumn("key", F.xxhash64("block", "key"))
    large = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > bucket_rows)
             .select("key", F.ceil(F.col("n") / bucket_rows).cast("int").alias("slices")))
    tasks = parts(prints.count() * blocks, rows_per_task)
    own = F.pmod(F.xxhash64("print"), F.col("slices")).cast("int")
    bucketed = (keyed.join(large, "key", "left").fillna(1, ["slices"]).withColumn("own", own)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
                .select("print", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")))
    return (bucketed.groupBy(F.pmod("bucket", F.lit(tasks)).alias("task"))
            .applyInPandas(lambda rows: _bucket_links(radius)(rows), "a long, b long"))


def near_copies(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (long) and component_id: the smallest doc_id reachable over links.

    Null, empty and blank texts share fingerprint 0 and so belong together.  Rows that repeat a
    doc_id each return a row; an empty table returns none.
    """
    prints = stored(with_fingerprint(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"), "fingerprints")
    nodes = stored(prints.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first")), "nodes")
    roots = components(fingerprint_links(nodes, radius), stored).select(F.col("a").alias("print"), F.col("b").alias("root"))
    rooted = nodes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    member = rooted.join(least, "root").select(F.col("print").alias("fingerprint"), "component_id")
    return prints.join(member, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Keep the document with the smallest doc_id of each group; rows that repeat it stay with it."""
    kept = near_copies(docs, shingle, radius).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
