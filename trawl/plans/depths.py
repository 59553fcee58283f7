"""Repair stored link depths after a re-crawl, without walking the whole site again.

First the URLs that lost every shortest path are found, level by level: a URL falls when no URL one
level above that still stands links to it.  Then new depths spread from what stands, over links that
appeared and links into the fallen URLs, again level by level, so that a URL's first new depth is its
smallest.  Both walks follow only URLs whose depth is in question.

Depths are tables of url and depth, links of src and dst.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl import schemas
from trawl.session import new_location, stored

_DEPTHS, _LINKS = "url string, depth int", "src string, dst string, depth int"


def _levels(df: DataFrame) -> list[int]:
    """The depths that occur; there are never more than the depth limit."""
    return sorted(r["depth"] for r in df.select("depth").distinct().collect())


def _together(spark, parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], _DEPTHS))


def _fallen(depths: DataFrame, removed: DataFrame, links: DataFrame) -> DataFrame:
    """url, depth of the URLs whose shortest paths are all gone."""
    spark = depths.sparkSession

    def on_shortest_paths(some: DataFrame) -> DataFrame:
        return (some.join(depths.select(F.col("url").alias("src"), F.col("depth").alias("above")), "src")
                .join(depths.select(F.col("url").alias("dst"), "depth"), "dst")
                .where("depth = above + 1").select("src", "dst", "depth"))

    lost = stored(on_shortest_paths(removed), "lost_links")
    lost_at = _levels(lost)
    if not lost_at:
        return spark.createDataFrame([], _DEPTHS)
    location = new_location(spark, "shortest_links")             # a folder for each level, so a step reads only its own
    on_shortest_paths(links).write.partitionBy("depth").parquet(location)
    shortest = spark.read.schema(_LINKS).parquet(location)
    found, above = [], spark.createDataFrame([], _DEPTHS)
    depth = lost_at[0]
    while depth <= lost_at[-1] or not above.isEmpty():
        here, gone = shortest.where(F.col("depth") == depth), above.select(F.col("url").alias("src"))
        doubtful = (lost.where(F.col("depth") == depth).select("dst")
                    .unionByName(here.join(gone, "src", "left_semi").select("dst")).distinct())
        above = stored(doubtful.join(here.join(gone, "src", "left_anti"), "dst", "left_anti")
                       .select(F.col("dst").alias("url"), F.lit(depth).alias("depth")), "fallen_urls")
        found.append(above)
        depth += 1
    return _together(spark, found)


def _spread(standing: DataFrame, fallen: DataFrame, added: DataFrame, links: DataFrame, max_depth: int) -> DataFrame:
    """url, depth of the URLs that get a depth smaller than what stands, or one at all."""
    spark = standing.sparkSession
    entries = added.unionByName(links.join(fallen.select(F.col("url").alias("dst")), "dst", "left_semi").select("src", "dst"))
    starts = stored(entries.join(standing.select(F.col("url").alias("src"), "depth"), "src")
                    .groupBy(F.col("dst").alias("url")).agg((F.min("depth") + 1).alias("depth"))
                    .join(standing.select("url", F.col("depth").alias("stands")), "url", "left")
                    .where(f"depth <= {max_depth} and (stands is null or depth < stands)").select("url", "depth"), "depth_starts")
    start_at = _levels(starts)
    reached, last = [], spark.createDataFrame([], _DEPTHS)
    for depth in range(start_at[0] if start_at else max_depth + 1, max_depth + 1):
        if depth > start_at[-1] and last.isEmpty():
            break
        next_to_last = links.join(last.select(F.col("url").alias("src")), "src", "left_semi").select(F.col("dst").alias("url"))
        settled = _together(spark, [standing.where(F.col("depth") <= depth), *reached])
        last = stored(starts.where(F.col("depth") == depth).select("url").unionByName(next_to_last).distinct()
                      .join(settled, "url", "left_anti").select("url", F.lit(depth).alias("depth")), "new_depths")
        reached.append(last)
    return _together(spark, reached)


def depth_changes(depths: DataFrame, removed: DataFrame, added: DataFrame, links: DataFrame,
                  max_depth: int = schemas.MAX_DEPTH) -> DataFrame:
    """url, old_depth, new_depth of every URL whose depth differs once ``links`` hold.

    ``removed`` and ``added`` are the links that ``links`` lacks or has beyond those that gave ``depths``.
    A missing depth is NULL: not reached, or deeper than ``max_depth``.
    """
    fallen = stored(_fallen(depths, removed, links), "fallen_urls")
    standing = stored(depths.join(fallen, "url", "left_anti").select("url", "depth"), "standing_depths")
    reached = stored(_spread(standing, fallen, added, links, max_depth), "new_depths")
    return (fallen.select("url").unionByName(reached.select("url")).distinct()
            .join(depths.select("url", F.col("depth").alias("old_depth")), "url", "left")
            .join(reached.select("url", F.col("depth").alias("new_depth")), "url", "left")
            .where(~F.col("old_depth").eqNullSafe(F.col("new_depth"))))


def with_changes(depths: DataFrame, changes: DataFrame) -> DataFrame:
    """``depths`` after ``changes``."""
    return (depths.select("url", "depth").join(changes, "url", "left_anti")
            .unionByName(changes.where("new_depth is not null").select("url", F.col("new_depth").alias("depth"))))
