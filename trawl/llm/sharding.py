"""Stable shards by jump consistent hashing, with gapless slots inside each shard.

A key's shard follows from the key and the shard count alone.  Every key owns a fixed stream of
random draws; the key jumps from shard to shard along that stream and stays at the last shard
below the count.  One more shard therefore only takes keys into itself, about 1/(n+1) of them,
and no ring table exists.  All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawl.llm.storage import parts, stored

# Jumps grow geometrically: 64 of them reach beyond any practical shard count, and keys that need
# more are carried on by a second loop.
_FIRST_JUMPS = 64
_DRAWS = float(1 << 31)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of each key.  A null key is a key like any other."""
    if shards < 1:
        raise ValueError("a key needs at least one shard")

    def jump(state, step):
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(_DRAWS)
        target = F.floor((state["next"] + 1) / draw).cast("long")
        return (F.when(state["next"] < shards, F.struct(state["next"].alias("at"), target.alias("next")))
                .otherwise(state))

    def jumps(start, first, last):
        return F.aggregate(F.sequence(F.lit(first), F.lit(last)), start, jump)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    state = jumps(start, 1, min(shards, _FIRST_JUMPS))
    if shards > _FIRST_JUMPS:
        state = F.when(state["next"] >= shards, state).otherwise(jumps(state, _FIRST_JUMPS + 1, shards))
    return state["at"].cast("int")


def assign(docs: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` and ``grown_shard`` (the shard once there is one more); replaces such columns.

    Narrow: no row moves.  Rows with equal keys share a shard; an empty table stays empty.
    """
    return docs.withColumns({"shard": jump_shard(F.col(key), shards),
                             "grown_shard": jump_shard(F.col(key), shards + 1)})


def number(rows: DataFrame, key: str, rows_per_part: int = 100_000) -> DataFrame:
    """Add ``slot``: each row's position in its shard, from 0 without gaps.

    Each shard is cut into parts by a hash of the whole row, so no task sorts a whole shard and
    rows that repeat one key spread unless they are equal throughout.  ``rows`` should hold keys
    and figures, not texts: it is written once and then numbered.
    """
    columns = rows.columns
    rows = stored(rows, "shard_rows")
    count = parts(rows.count(), rows_per_part)
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*columns), F.lit(count)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_rows"))
              .select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy("shard", "_part").orderBy(key, *[c for c in columns if c != key])
    return (rows.withColumn("_place", F.row_number().over(inside) - 1)
            .join(starts, ["shard", "_part"])
            .select(*columns, (F.col("_start") + F.col("_place")).alias("slot")))
