"""Bring two copies of the robots cache into agreement by comparing digests before rows.

Each copy is summed up in a tree of digests: one for each range of domain hashes, and one for each part
of a range.  Only ranges whose digests differ are looked at more closely, so copies that mostly
agree exchange digests and few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawl.functions.html import trimmed
from trawl.session import stored

VALUES = ["robots_txt", "crawl_delay_ms", "is_allowed", "fetched_at"]
_LEVELS = (8, 16)      # bits of the domain hash that name a range, from the root down


def entries(cache: DataFrame, *ties: Column) -> DataFrame:
    """domain and values: the latest row of each domain, white space and case aside; ``ties`` order equal times."""
    first = Window.partitionBy("key").orderBy(F.desc("fetched_at"), *ties)
    rows = cache.withColumn("key", F.lower(trimmed(F.col("domain")))).withColumn("place", F.row_number().over(first))
    return rows.where("place = 1").select(F.col("key").alias("domain"), *VALUES)


def _range(bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("domain"), 64 - bits)


def differing_ranges(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """``range``: the smallest hash ranges in which the copies differ, found from the root down."""
    digest = F.xxhash64("domain", *VALUES, *[F.col(c).isNull() for c in VALUES]).cast("decimal(38,0)")
    leaves = [stored(copy.select(_range(_LEVELS[-1]).alias("range"), digest.alias("digest")).groupBy("range").agg(F.sum("digest").alias("digest")),
                     "cache_digests") for copy in (ours, theirs)]
    for bits in _LEVELS:
        upper = F.shiftright("range", _LEVELS[-1] - bits).alias("upper")
        sums = [copy.groupBy(upper).agg(F.sum("digest").alias(name)) for copy, name in zip(leaves, ("ours", "theirs"))]
        found = sums[0].join(sums[1], "upper", "full").where(~F.col("ours").eqNullSafe(F.col("theirs"))).select("upper")
        leaves = [copy.join(found, F.shiftright("range", _LEVELS[-1] - bits) == F.col("upper"), "left_semi") for copy in leaves]
    return found.withColumnRenamed("upper", "range")


def differences(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """domain, held_by and the later entry of every domain on which the copies differ; ours at a tie."""
    ranges = stored(differing_ranges(ours, theirs), "differing_ranges")
    left, right = (copy.join(ranges, _range(_LEVELS[-1]) == F.col("range"), "left_semi").select("domain", F.struct(*VALUES).alias(side))
                   for copy, side in ((ours, "ours"), (theirs, "theirs")))
    both = left.join(right, "domain", "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))
    held = F.when(F.col("theirs").isNull(), "domain_info").when(F.col("ours").isNull(), "nodes").otherwise("both")
    later = F.col("ours").isNull() | F.coalesce(F.col("theirs.fetched_at") > F.col("ours.fetched_at"), F.lit(False))
    return both.select("domain", held.alias("held_by"), F.when(later, F.col("theirs")).otherwise(F.col("ours")).alias("kept")).select(
        "domain", "held_by", "kept.*")


def with_kept(copy: DataFrame, kept: DataFrame) -> DataFrame:
    """The entries of a copy after it took over the kept ones."""
    return copy.join(kept.select("domain"), "domain", "left_anti").unionByName(kept.select("domain", *VALUES))
