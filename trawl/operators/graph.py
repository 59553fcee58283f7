"""Operators on large graphs: importance of pages by their links, and groups of tied URLs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.session import stored


def numbered(edges: DataFrame, *others: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (url, id) of ``edges`` (src, dst) and ``others`` (url), and the edges with ids in place of URLs.

    Steps that read the edges again and again then ship two numbers for each instead of two URLs.
    Ids ascend in the order of the URLs.
    """
    found = edges.select(F.explode(F.array("src", "dst")).alias("url"))
    for other in others:
        found = found.union(other.select("url"))
    nodes = stored(found.where("url is not null").distinct().orderBy("url").select("url", F.monotonically_increasing_id().alias("id")), "graph_nodes")
    for end in ("src", "dst"):
        ids = nodes.select(F.col("url").alias(end), F.col("id").alias("_id"))
        edges = edges.join(ids, end).drop(end).withColumnRenamed("_id", end)
    return nodes, stored(edges, "graph_edges")


def link_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 2e-4) -> DataFrame:
    """url, in_links, rank: PageRank over link graph edges (src_url, dst_url, rel).

    Only anchors between different pages count, each pair once.  Pages without outgoing links
    spread their rank over all pages, which scales every rank alike: so walks of growing length
    are summed from equal weights, and the sum is normalised once at the end.  What all longer
    walks can still add is bounded by the growth of the last step; the loop ends when no page's
    rank is off by more than ``tolerance`` of itself.
    """
    edges = stored(edges.select(F.col("src_url").alias("src"), F.col("dst_url").alias("dst"), (F.col("rel") == "a").alias("anchor"))
                   .distinct(), "link_rank_edges")
    nodes, links = numbered(edges)
    links = links.where("anchor AND src <> dst").select("src", "dst")
    out_links = links.groupBy("src").agg(F.count(F.lit(1)).alias("out_links"))
    in_links = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_links"))
    links = stored(links.join(out_links, "src"), "link_rank_links")
    ranks = stored(nodes.select("id").join(in_links, "id", "left").select(
        "id", F.coalesce("in_links", F.lit(0)).alias("in_links"),
        F.lit(1.0).alias("total"), F.lit(1.0).alias("step")), "link_ranks")
    while True:
        moved = (ranks.where("step > 0").join(links, F.col("id") == F.col("src"))
                 .groupBy("dst").agg((F.lit(damping) * F.sum(F.col("step") / F.col("out_links"))).alias("next")))
        step = F.coalesce("next", F.lit(0.0))
        ranks = stored(ranks.join(moved, F.col("id") == F.col("dst"), "left").select(
            "id", "in_links", (F.col("total") + step).alias("total"), step.alias("step"),
            F.try_divide(step, "step").alias("growth")), "link_ranks")
        seen = ranks.agg(F.max("step").alias("step"), F.max(F.col("step") / F.col("total")).alias("share"),
                         F.min("growth").alias("low"), F.max("growth").alias("high")).first()
        if not seen["step"] or seen["step"] <= tolerance:
            ahead = 0.0
            break
        if seen["high"] < 1:                                     # later steps shrink at least as fast
            least, most = (g / (1 - g) for g in (seen["low"], seen["high"]))
            if (most - least) / 2 * seen["share"] <= tolerance:
                ahead = (most + least) / 2
                break
    weight = F.col("total") + F.lit(ahead) * F.col("step")
    whole = ranks.agg(F.sum(weight)).first()[0]
    return ranks.join(nodes, "id").select("url", "in_links", (weight / F.lit(whole)).alias("rank"))


def components(links: DataFrame, store: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """From links (a, b), one row (a, b) per node whose connected component has a smaller node b.

    Large-star and small-star steps alternate: each points nodes at the smallest neighbour they
    know, so links never outgrow the graph and the number of steps grows with the logarithm of
    its longest path.  ``store`` writes every step and reads it back.
    """
    links = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
            .select("x.a", "x.b").where("a <> b").distinct())
        links = store(small, "links")
        last, mark = mark, links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == last:
            return links


def clusters(ties: DataFrame) -> DataFrame:
    """url, page, members: each URL tied to another one, with its cluster's smallest URL and size."""
    tied = components(ties)
    sizes = tied.groupBy(F.col("b").alias("page")).agg((F.count(F.lit(1)) + 1).alias("members"))
    rows = tied.select(F.col("a").alias("url"), F.col("b").alias("page")).union(sizes.select("page", "page"))
    return rows.join(sizes, "page").select("url", "page", "members")
