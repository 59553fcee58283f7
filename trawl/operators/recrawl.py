"""Versioned captures, change detection, re-crawl priority and duplicate detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawl.functions import html, urls
from trawl.operators.fetch import html_gate, kept_body, latest_capture, sha256_hex
from trawl.operators.frontier import ts
from trawl.operators.ranking import global_rank
from trawl.session import stored

EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # SHA-256 of ''


def latest_snapshots(responses: DataFrame, n: int = 3) -> DataFrame:
    """resp_id, url, fetched_at, rank (1 = newest) for the ``n`` newest captures of each URL.

    A rank filter over a window: Spark keeps only ``n`` rows per URL and task
    before the shuffle.
    """
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("resp_id").desc())
    return (responses.select("resp_id", "url", "fetched_at")
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n))


def content_changes(responses: DataFrame, cut) -> DataFrame:
    """url, prev_hash, curr_hash, change between the captures before and from ``cut``.

    One aggregation per URL: conditional ``max_by`` picks the newest capture on
    each side of the cut, so no self-join is needed.
    """
    df = responses.select("url", "fetched_at", "resp_id", sha256_hex(kept_body()).alias("h"))
    before = F.col("fetched_at") < ts(cut)
    order = F.struct("fetched_at", "resp_id")
    out = df.groupBy("url").agg(
        F.max_by(F.when(before, F.col("h")), F.when(before, order)).alias("prev_hash"),
        F.max_by(F.when(~before, F.col("h")), F.when(~before, order)).alias("curr_hash"))
    change = (F.when(F.col("prev_hash").isNull(), F.lit("new"))
              .when(F.col("curr_hash").isNull(), F.lit("gone"))
              .when(F.col("prev_hash") == F.col("curr_hash"), F.lit("unchanged"))
              .otherwise(F.lit("changed")))
    return out.withColumn("change", change)


def change_counts(responses: DataFrame) -> DataFrame:
    """url, captures, changes, first_crawl_at and last_crawl_at; a change is a body unlike the capture's before it."""
    df = responses.select("url", "fetched_at", "resp_id", sha256_hex(kept_body()).alias("h"))
    w = Window.partitionBy("url").orderBy("fetched_at", "resp_id")
    df = df.withColumn("_changed", (F.lag("h").over(w).isNotNull()
                                    & (F.lag("h").over(w) != F.col("h"))).cast("int"))
    return df.groupBy("url").agg(F.count(F.lit(1)).alias("captures"), F.sum("_changed").cast("long").alias("changes"),
                                 F.min("fetched_at").alias("first_crawl_at"), F.max("fetched_at").alias("last_crawl_at"))


def _span_seconds() -> Column:
    return (F.unix_micros("last_crawl_at") - F.unix_micros("first_crawl_at")) / 1_000_000


def recrawl_queue(responses: DataFrame, default_days: int = 7) -> DataFrame:
    """url, captures, changes, est_interval_s, last_crawl_at, next_due, priority."""
    agg = change_counts(responses)
    span_s = _span_seconds()
    est = F.when(F.col("changes") > 0, span_s / F.col("changes")).cast("double")
    interval_s = F.coalesce(F.col("est_interval_s"), F.lit(float(default_days * 86400)))
    agg = agg.withColumn("est_interval_s", est)
    agg = agg.withColumn("next_due", F.timestamp_micros(
        F.unix_micros("last_crawl_at") + (interval_s * 1_000_000).cast("long")))
    ranked = global_rank(agg, [F.col("next_due"), F.col("url")])
    return ranked.select("url", "captures", "changes", "est_interval_s", "last_crawl_at", "next_due",
                         (F.col("_grank") + 1).alias("priority"))


def latest_hashes(responses: DataFrame) -> DataFrame:
    """url, content_hash of each URL's latest capture, where it has a body."""
    hashes = responses.select("url", "fetched_at", "resp_id", sha256_hex(kept_body()).alias("content_hash"))
    latest = latest_capture(urls.fence(hashes, "content_hash"))  # hashes are ranked, bodies stay where they were read
    return latest.select("url", "content_hash").filter(F.col("content_hash") != EMPTY_SHA256)


def duplicate_content(responses: DataFrame) -> DataFrame:
    """content_hash, copies, keeper, urls for bodies shared by two or more URLs."""
    return (latest_hashes(responses).groupBy("content_hash")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("url").alias("keeper"),
                 F.sort_array(F.collect_list("url")).alias("urls"))
            .filter(F.col("copies") >= 2))


def content_ties(responses: DataFrame) -> DataFrame:
    """a, b: each URL with the smallest URL of the same content, however many share it."""
    hashes = stored(latest_hashes(responses), "content_hashes")
    keepers = hashes.groupBy("content_hash").agg(F.min("url").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return hashes.join(keepers, "content_hash").select(F.col("url").alias("a"), "b")


def spa_candidates(responses: DataFrame, min_chars: int = 2000) -> DataFrame:
    """resp_id, url, body_chars of newest captures that are HTML with no anchors but much text."""
    body = kept_body_no_status()
    chars = F.length(body).cast("long")
    bare = F.when(chars >= min_chars, F.size(html.anchor_hrefs(html.strip_non_markup(body))) == 0)
    pages = responses.select("resp_id", "url", "fetched_at", F.struct(chars.alias("chars"), bare.alias("bare")).alias("page"))
    latest = latest_capture(urls.fence(pages, "page"))           # two numbers a capture are ranked, not its body
    return latest.filter("page.bare").select("resp_id", "url", F.col("page.chars").alias("body_chars"))


def kept_body_no_status(cap: int = 5_242_880):
    """Body kept by the HTML and size gates (regardless of status)."""
    over = (F.coalesce(F.col("content_length") > cap, F.lit(False))
            | F.coalesce(F.octet_length("body") > cap, F.lit(False)))
    return F.when(html_gate(F.col("content_type")) & ~over, F.col("body"))


def redirect_targets(resolved: DataFrame) -> DataFrame:
    """url, target: the normalised page that each URL's redirects reach, if they reach one."""
    ok = resolved.filter(F.col("error").isNull() & F.col("final_status").between(200, 299))
    return (urls.normalize_column(ok, "final_url", None, "target").filter(F.col("target").isNotNull())
            .select("url", "target"))


def redirect_dedup(resolved: DataFrame) -> DataFrame:
    """target, members, keeper, urls: URLs whose redirects end at the same normalised 2xx target."""
    return (redirect_targets(resolved).groupBy("target")
            .agg(F.countDistinct("url").alias("members"), F.min("url").alias("keeper"),
                 F.sort_array(F.collect_set("url")).alias("urls")))
