"""Crawler traps that fixed URL rules miss: sections with ever more URLs but hardly any new content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.functions import urls
from trawl.operators.fetch import latest_capture

MIN_CHILDREN, MAX_NEW_CONTENT = 50, 0.1
_URL = r"(?s)^[^:/?#]+://([^/?#]*)([^?#]*)(\?[^#]*)?"


def url_pieces(url: F.Column) -> F.Column:
    """Host in lower case, the non-empty path segments, and the query with its question mark if there is one."""
    host = F.lower(F.regexp_replace(F.regexp_extract(url, _URL, 1), r"^.*@|:[0-9]*$", ""))
    query = F.regexp_extract(url, _URL, 3)
    path = F.filter(F.split(F.regexp_extract(url, _URL, 2), "/"), lambda s: s != "")
    return F.concat(F.array(host), path, F.when(query != "", F.array(query)).otherwise(F.array().cast("array<string>")))


def plain_content(body: F.Column) -> F.Column:
    """The body without tags, digits and white space: dates and counters do not make a page new."""
    return F.regexp_replace(F.regexp_replace(body, r"<[^>]*>", ""), r"[0-9\s]+", "")


def trap_prefixes(responses: DataFrame, min_children: int = MIN_CHILDREN, max_new: float = MAX_NEW_CONTENT) -> DataFrame:
    """prefix, urls, children, bodies of every section with many children and few different bodies.

    The tree of path prefixes is never built in one place: every page names the prefixes above it,
    and Spark counts distinct children and contents of each.  Contents are compared by their
    SHA-256, taken where the body is read.
    """
    good = F.col("status").between(200, 299) & F.col("body").isNotNull()
    hashed = responses.select("url", "fetched_at", "resp_id", F.when(good, F.unhex(F.sha2(plain_content(F.col("body")), 256))).alias("content"))
    pages = latest_capture(urls.fence(hashed, "content")).where(F.col("content").isNotNull())
    pieces = pages.select("url", "content", url_pieces(F.col("url")).alias("pieces"))
    above = pieces.where(F.size("pieces") > 1).select("content", "pieces", F.explode(F.sequence(F.lit(1), F.size("pieces") - 1)).alias("depth"))
    named = above.select(F.array_join(F.slice("pieces", 1, F.col("depth")), "/").alias("prefix"),
                         F.get("pieces", F.col("depth")).alias("child"), "content")
    counted = named.groupBy("prefix").agg(F.count(F.lit(1)).alias("urls"), F.count_distinct("child").alias("children"),
                                          F.count_distinct("content").alias("bodies"))
    return counted.where((F.col("children") >= min_children) & (F.col("bodies") <= max_new * F.col("urls")))
