"""Captured bodies stored as shared chunks, cut where their content says so.

A rolling hash over the last 32 bytes decides where a chunk may end, so a cut depends on the text
around it and not on its place.  An insertion changes the chunks it touches, and the cuts behind it
fall where they fell before.  Versions of a page, and pages with common parts, share their chunks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.session import kept_location

SHORTEST, LONGEST = 256, 8192
_CUT_BITS = 10      # one place in 1,024 may end a chunk
_WINDOW = 32
#: A fixed random number for each byte value.
_MIXED = np.random.Generator(np.random.PCG64(32)).integers(0, 1 << 32, 256, np.uint32)
_BLOCK = 1 << 20


def _possible_cuts(body: np.ndarray) -> np.ndarray:
    """Places behind which a chunk may end, from the hash of the ``_WINDOW`` bytes before each."""
    found = []
    for start in range(0, len(body), _BLOCK):
        lead = min(start, _WINDOW - 1)
        rolled, width = _MIXED[body[start - lead:start + _BLOCK]], 1
        while width < _WINDOW:          # sums over 2, 4, 8, ... bytes; older bytes are shifted further
            older = np.zeros_like(rolled)
            older[width:] = rolled[:-width] << np.uint32(width)
            rolled, width = rolled + older, 2 * width
        found.append(np.flatnonzero(rolled[lead:] >> np.uint32(32 - _CUT_BITS) == 0) + start + 1)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def split(body: bytes) -> list[bytes]:
    """The chunks of a body: 256 to 8,192 bytes each, the last one possibly shorter.  An empty body is one empty chunk."""
    cuts, ends, start = _possible_cuts(np.frombuffer(body, np.uint8)), [], 0
    while len(body) - start > SHORTEST:
        at = np.searchsorted(cuts, start + SHORTEST)
        end = min(int(cuts[at]) if at < len(cuts) else len(body), start + LONGEST, len(body))
        ends.append(end)
        start = end
    if start < len(body) or not body:
        ends.append(len(body))
    return [body[a:b] for a, b in zip([0, *ends], ends)]


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _split_bodies(bodies: pa.Array) -> pa.Array:
    return pa.array([None if b is None else split(b.encode()) for b in bodies.to_pylist()], pa.list_(pa.binary()))


def store_bodies(spark: SparkSession, responses: DataFrame, state: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(captures, chunks) after storing the bodies of ``responses``.

    ``captures``: resp_id and chunk_ids, in order.  ``chunks``: chunk_id (SHA-256) and chunk, each once.
    With the same folder ``state`` a later run adds only captures and chunks that are not stored yet.
    Captures without a body are not stored.
    """
    capture_folder, chunk_folder = (kept_location(spark, name, state) for name in ("body_captures", "body_chunks"))
    schemas = "resp_id long, chunk_ids array<string>", "chunk_id string, chunk binary"
    for folder, schema in zip((capture_folder, chunk_folder), schemas):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)
    captures, chunks = (spark.read.schema(schema).parquet(folder) for folder, schema in zip((capture_folder, chunk_folder), schemas))

    bodies = responses.where(F.col("body").isNotNull()).select("resp_id", "body")
    new = bodies.join(captures.select("resp_id"), "resp_id", "left_anti")
    pieces = new.select("resp_id", _split_bodies("body").alias("pieces"))
    # chunks first: a run that stops in between leaves no capture without its chunks
    single = (pieces.select(F.explode("pieces").alias("chunk")).select(F.sha2("chunk", 256).alias("chunk_id"), "chunk")
              .groupBy("chunk_id").agg(F.first("chunk").alias("chunk")))
    single.join(chunks.select("chunk_id"), "chunk_id", "left_anti").write.mode("append").parquet(chunk_folder)
    listed = pieces.select("resp_id", F.transform("pieces", lambda c: F.sha2(c, 256)).alias("chunk_ids"))
    listed.write.mode("append").parquet(capture_folder)
    return tuple(spark.read.schema(schema).parquet(folder) for folder, schema in zip((capture_folder, chunk_folder), schemas))


def body_chunks(captures: DataFrame, chunks: DataFrame) -> DataFrame:
    """resp_id, pos, chunk_id, chunk: what every stored body is made of."""
    places = captures.select("resp_id", F.posexplode("chunk_ids").alias("pos", "chunk_id"))
    return places.join(chunks, "chunk_id").select("resp_id", "pos", "chunk_id", "chunk")


def restore_bodies(captures: DataFrame, chunks: DataFrame) -> DataFrame:
    """resp_id and body of every stored capture."""
    parts = body_chunks(captures, chunks).groupBy("resp_id").agg(F.array_sort(F.collect_list(F.struct("pos", "chunk"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda body, part: F.concat(body, part["chunk"]))
    return parts.select("resp_id", F.decode(joined, "UTF-8").alias("body"))
