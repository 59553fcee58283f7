"""Crawl rounds over captured responses, set at a time.

One round is one lazy plan: claim due work, check robots, fetch from the
captured responses (following redirects), route every outcome, extract and
enqueue the children of fetched pages and advance the timers of domains that
were fetched.  The Spark driver only loops over rounds; each round's frontier is
written as a snapshot and read back, which cuts lineage and makes a lost
executor cost at most one round.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl import schemas
from trawl.functions import urls as U
from trawl.operators import fetch, frontier as fr, robots
from trawl.operators.graph import numbered
from trawl.operators.links import page_links
from trawl.operators.outcomes import classify
from trawl.session import new_location, stored


def write_snapshot(spark: SparkSession, df: DataFrame, name: str = "frontier") -> str:
    """Write a frontier snapshot in folders by known status; the rows keep their status as it is."""
    location = new_location(spark, name)
    folder = F.when(F.col("status").isin(*schemas.STATUSES), F.col("status")).otherwise("other")
    (fr.conform(df).withColumn("status_folder", folder)
     .write.mode("overwrite").partitionBy("status_folder").parquet(location))
    return location


def read_snapshot(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(schemas.FRONTIER).parquet(location).select(*schemas.FRONTIER_COLUMNS)


# ---------------------------------------------------------------- start and restart

def init_frontier(spark: SparkSession, seeds: DataFrame, frontier: DataFrame, as_of
                  ) -> tuple[DataFrame, str]:
    """Create frontier rows for new valid seeds; write the frontier, an empty domain cache and
    the rejected seeds.  Returns (inserted rows, frontier location).  Rerunning on the written
    frontier inserts nothing."""
    rows, rejected = fr.seed_rows(seeds, frontier, as_of)
    rows = fr.fresh_ids(rows.drop("id"), frontier)
    inserted_loc = new_location(spark, "seeded")
    fr.conform(rows).write.mode("overwrite").parquet(inserted_loc)
    inserted = read_snapshot(spark, inserted_loc)
    location = write_snapshot(spark, frontier.unionByName(inserted), "frontier_seeded")
    spark.createDataFrame([], schemas.DOMAIN_INFO).write.mode("overwrite").parquet(
        new_location(spark, "domain_info"))
    rejected.write.mode("overwrite").parquet(new_location(spark, "rejected_seeds"))
    return inserted, location


def resume(frontier: DataFrame, as_of, stalled_minutes: int = schemas.STALLED_MINUTES
           ) -> tuple[DataFrame, DataFrame]:
    """(clean frontier, quarantined rows): valid statuses only, one row per URL, stalled claims requeued."""
    kept, quarantined = fr.clean_snapshot(frontier)
    kept = fr.requeue_stalled(kept, as_of, stalled_minutes).drop("requeued")
    return fr.conform(kept), quarantined


def repair_domains(frontier: DataFrame, as_of) -> DataFrame:
    """Fill a missing domain from the URL's host; pending rows whose URL has no host cannot be
    claimed ever, so they are failed with an error instead of blocking the end of the crawl."""
    host = U.url_host(U.parse(F.col("url")))
    df = frontier.withColumn("domain", F.coalesce(F.col("domain"), F.when(host != "", host)))
    hopeless = (F.col("status") == "pending") & F.col("domain").isNull()
    return fr.conform(
        df.withColumn("error", F.when(hopeless, F.lit("invalid url")).otherwise(F.col("error")))
          .withColumn("updated_at", F.when(hopeless, fr.ts(as_of)).otherwise(F.col("updated_at")))
          .withColumn("status", F.when(hopeless, F.lit("failed")).otherwise(F.col("status"))))


# ---------------------------------------------------------------- one round

def round_outcomes(claimed: DataFrame, responses: DataFrame, domain_info: DataFrame, as_of,
                   max_retries: int = schemas.MAX_RETRIES) -> DataFrame:
    """Per claimed id: the new status, http status (or keep), error, retry count, due time, hash."""
    cls = stored(classify(claimed, responses, domain_info), "round_classes").withColumnRenamed("fetch_error", "error")
    status = F.coalesce(F.col("final_status"), F.lit(0))
    as_capture = cls.select(F.col("url"), status.alias("status"), F.col("error")).distinct()
    failing = claimed.join(cls.filter(F.col("outcome").isin("fetch_error", "retryable_status"))
                           .select("id"), "id", "left_semi")
    routed = fr.route_failures(failing, as_capture, as_of, max_retries).select(
        "id", F.col("action").alias("_action"), F.col("new_retry_count").alias("_retry"),
        F.col("http_status").alias("_route_http"), F.col("next_fetch_at").alias("_next"),
        F.col("error").alias("_route_error"))
    finals = cls.select(F.col("final_url").alias("url")).filter(F.col("url").isNotNull()).distinct()
    captures = fetch.latest_capture(responses.join(finals, "url", "left_semi"))
    hashes = captures.select(F.col("url").alias("_hu"), fetch.sha256_hex(fetch.kept_body()).alias("_hash"))
    df = (claimed.select("id", "url", "retry_count", "next_fetch_at", "http_status")
          .join(cls.select("id", "outcome", "final_url", "final_status", F.col("error").alias("_ferr")),
                "id", "left")
          .join(routed, "id", "left")
          .join(hashes, F.col("final_url") == F.col("_hu"), "left"))
    o = F.col("outcome")
    routed_hit = F.col("_action").isNotNull()
    new_status = (F.when(o == "done", F.lit("done"))
                  .when(routed_hit & (F.col("_action") == "retry"), F.lit("pending"))
                  .otherwise(F.lit("failed")))
    keep_http = o.isin("robots_rejected", "unfetched", "out_of_scope")
    new_http = (F.when(o == "done", F.col("final_status")).when(routed_hit, F.col("_route_http"))
                .when(o == "fetch_error", F.col("final_status")))
    error = (F.when(o == "done", F.lit(None).cast("string"))
             .when(o == "robots_rejected", F.lit(fr.ROBOTS_ERROR))
             .when(o == "unfetched", F.lit(fetch.NOT_CAPTURED))
             .when(o == "out_of_scope", F.concat(F.lit("redirect led out of scope: "), F.col("final_url")))
             .when(routed_hit, F.col("_route_error"))
             .otherwise(F.col("_ferr")))
    return df.select(
        "id", new_status.alias("_status"), keep_http.alias("_keep_http"), new_http.cast("int").alias("_http"),
        error.alias("_error"),
        F.when(routed_hit, F.col("_retry")).otherwise(F.col("retry_count")).cast("int").alias("_retry"),
        F.when(routed_hit, F.col("_next")).otherwise(F.col("next_fetch_at")).alias("_next"),
        F.when(o == "done", F.col("_hash")).alias("_hash"),
        (o == "done").alias("_done"), F.col("final_url").alias("_final_url"))


def apply_round(frontier: DataFrame, outcomes: DataFrame, as_of) -> DataFrame:
    now = fr.ts(as_of)
    df = frontier.join(outcomes, "id", "left")
    hit = F.col("_status").isNotNull()

    def pick(new, old):
        return F.when(hit, new).otherwise(F.col(old))

    out = (df.withColumn("status", pick(F.col("_status"), "status"))
           .withColumn("http_status", pick(F.when(F.col("_keep_http"), F.col("http_status"))
                                           .otherwise(F.col("_http")), "http_status"))
           .withColumn("error", pick(F.col("_error"), "error"))
           .withColumn("retry_count", pick(F.col("_retry"), "retry_count"))
           .withColumn("next_fetch_at", pick(F.col("_next"), "next_fetch_at"))
           .withColumn("updated_at", pick(now, "updated_at"))
           .withColumn("fetched_at", pick(F.when(F.col("_status") != "pending", now)
                                          .otherwise(F.col("fetched_at")), "fetched_at"))
           .withColumn("content_hash", pick(F.when(F.col("_done"), F.col("_hash"))
                                            .otherwise(F.col("content_hash")), "content_hash")))
    return fr.conform(out)


def crawl_round(frontier: DataFrame, responses: DataFrame, domain_info: DataFrame, as_of,
                per_domain: int | None = None, batch: int | None = None,
                max_depth: int = schemas.MAX_DEPTH, max_pages: int | None = None,
                max_retries: int = schemas.MAX_RETRIES,
                stalled_minutes: int = schemas.STALLED_MINUTES,
                frontier_rows: int | None = None, max_id: int | None = None,
                report: dict | None = None) -> DataFrame:
    """The frontier after one round at ``as_of`` (new rows get ids above the current maximum).

    ``frontier_rows`` and ``max_id`` of the input frontier can be passed in when known."""
    frontier = fr.conform(fr.requeue_stalled(frontier, as_of, stalled_minutes).drop("requeued"))
    spark = frontier.sparkSession
    claimed = fr.claim(frontier, as_of, batch=batch, per_domain=per_domain, exclusive=True)
    claimed_loc = new_location(spark, "round_claimed")
    claimed.write.mode("overwrite").parquet(claimed_loc)
    claimed = spark.read.schema(schemas.FRONTIER).parquet(claimed_loc)
    if report is not None:
        report["claimed"] = claimed.count()
    outcomes_loc = new_location(spark, "round_outcomes")
    round_outcomes(claimed, responses, domain_info, as_of, max_retries) \
        .write.mode("overwrite").parquet(outcomes_loc)
    outcomes = spark.read.parquet(outcomes_loc)
    updated = apply_round(frontier, outcomes, as_of)

    done = outcomes.filter(F.col("_done")).select("id", "_final_url")
    parents = claimed.select("id", F.col("url").alias("parent_url"), "depth").join(done, "id", "inner")
    fetched = done.select(F.col("_final_url").alias("url")).distinct()
    links = page_links(responses.join(fetched, "url", "left_semi")).select(
        F.col("url").alias("_src"), "link", "pos")
    cands = (parents.join(links, F.col("_final_url") == F.col("_src"), "inner")
             .select(F.col("link").alias("href"), "parent_url", (F.col("depth") + 1).alias("depth"),
                     "pos", F.lit(0).cast("long").alias("cand_id")))
    cands_loc = new_location(spark, "round_candidates")
    cands.write.mode("overwrite").parquet(cands_loc)
    cands = spark.read.parquet(cands_loc)
    children = fr.enqueue(updated, cands, as_of, max_depth=max_depth, max_pages=max_pages,
                          slots="post_dedup", normalized=True, frontier_rows=frontier_rows,
                          candidate_rows=cands.count())
    children = fr.fresh_ids(children.drop("id"), updated, max_id=max_id)

    fetched_domains = claimed.join(done.select("id"), "id", "left_semi").select("domain").distinct()
    delays = robots.robots_delay(domain_info).select(F.col("domain").alias("_d"), "delay_ms")
    cached = domain_info.select(F.col("domain").alias("_d2"), "crawl_delay_ms")
    next_at = (fetched_domains.join(cached, F.col("domain") == F.col("_d2"), "left")
               .join(delays, F.col("domain") == F.col("_d"), "left")
               .select("domain", fr.plus_ms(fr.ts(as_of), F.coalesce(
                   "crawl_delay_ms", "delay_ms", F.lit(schemas.DEFAULT_CRAWL_DELAY_MS))).alias("next_at")))
    grown = updated.unionByName(fr.conform(children))
    return fr.conform(fr.advance_domain_timers(grown, next_at))


def crawl(spark: SparkSession, frontier: DataFrame, responses: DataFrame, domain_info: DataFrame,
          start, max_rounds: int | None = None, round_seconds: int = 60, **round_options
          ) -> tuple[DataFrame, dt.datetime, int]:
    """Run rounds until nothing is pending or in progress (or for ``max_rounds``, if given).

    Simulated time starts at ``start`` and advances ``round_seconds`` per round (one
    round stands for that much crawling: it covers the usual crawl delays and the first
    retry backoffs); when nothing can be claimed it jumps to the next due or stall time,
    so waiting costs no rounds.  Returns (final frontier, final time, rounds run).
    """
    as_of = _as_datetime(start)
    responses = latest_captures_table(spark, responses)
    frontier = read_snapshot(spark, write_snapshot(spark, frontier, "crawl_round"))
    rounds = 0
    stalled_minutes = round_options.get("stalled_minutes", schemas.STALLED_MINUTES)
    while max_rounds is None or rounds < max_rounds:
        status = F.col("status")
        left = frontier.agg(
            F.count_if(status == "pending").alias("pending"),
            F.count_if(status == "in_progress").alias("in_progress"),
            F.count(F.lit(1)).alias("rows"), F.max("id").alias("max_id")).first()
        if left["pending"] + left["in_progress"] == 0:
            break
        ready = fr.conform(fr.requeue_stalled(frontier, as_of, stalled_minutes).drop("requeued"))
        if fr.claim(ready, as_of, batch=None, per_domain=None).isEmpty():
            now_us = int((as_of - _EPOCH) / dt.timedelta(microseconds=1))
            nxt_t = frontier.agg(
                F.min(F.when((status == "pending") & F.col("domain").isNotNull()
                             & (F.unix_micros("next_fetch_at") > now_us),
                             F.unix_micros("next_fetch_at"))).alias("due"),
                F.min(F.when(status == "in_progress",
                             F.unix_micros("updated_at") + stalled_minutes * 60_000_000 + 1))
                .alias("stall")).first()
            events = [t for t in (nxt_t["due"], nxt_t["stall"]) if t is not None]
            if not events:
                break
            as_of = max(as_of, _EPOCH + dt.timedelta(microseconds=min(events)))
        nxt = crawl_round(frontier, responses, domain_info, as_of, frontier_rows=left["rows"],
                          max_id=left["max_id"], **round_options)
        frontier = read_snapshot(spark, write_snapshot(spark, nxt, "crawl_round"))
        rounds += 1
        as_of = as_of + dt.timedelta(seconds=round_seconds)
    return frontier, as_of, rounds


def latest_captures_table(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """Each URL's newest capture, written once so that rounds and redirect hops join a
    materialised table instead of re-ranking all captures every time."""
    location = new_location(spark, "latest_captures")
    fetch.latest_capture(responses).write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


_EPOCH = dt.datetime(1970, 1, 1)


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value.replace(tzinfo=None)


# ---------------------------------------------------------------- link depth

def seed_urls(seeds: DataFrame) -> DataFrame:
    """The distinct normalised URLs of the seeds; what is no URL is left out."""
    s = U.normalize_column(seeds.select(F.col("url").alias("_raw")), "_raw", None, "url")
    return s.filter(F.col("url").isNotNull()).select("url").distinct()


def bfs_depth(spark: SparkSession, seeds: DataFrame, responses: DataFrame,
              max_depth: int = schemas.MAX_DEPTH) -> DataFrame:
    """url, depth, parent_url: minimum link depth from the seeds over the captured pages."""
    edges = page_links(responses).select(F.col("url").alias("src"), F.col("link").alias("dst"), "pos")
    return link_depths(seed_urls(seeds), stored(edges, "bfs_edges"), max_depth)


def link_depths(roots: DataFrame, edges: DataFrame, max_depth: int = schemas.MAX_DEPTH) -> DataFrame:
    """url, depth, parent_url: fewest links from ``roots`` (url) over ``edges`` (src, dst, pos).

    Level by level: links of the previous level's URLs, minus every URL seen at a
    smaller level, with the smallest (parent, pos) as parent.  URLs are numbered in their
    order first, so that no level ships URLs, and each level is written out once.
    """
    nodes, edges = numbered(edges, roots)
    level = stored(roots.join(nodes, "url").select("id", F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent")), "bfs_level")
    levels = [level]
    visited = level.select("id")
    for depth in range(1, max_depth + 1):
        nxt = (level.select(F.col("id").alias("src")).join(edges, "src", "inner")
               .join(visited, F.col("dst") == visited["id"], "left_anti")
               .groupBy(F.col("dst").alias("id"))
               .agg(F.min(F.struct("src", "pos")).alias("p"))
               .select("id", F.lit(depth).alias("depth"), F.col("p.src").alias("parent")))
        level = stored(nxt, "bfs_level")
        if level.isEmpty():
            break
        levels.append(level)
        visited = visited.unionByName(level.select("id"))
    parents = nodes.select(F.col("id").alias("parent"), F.col("url").alias("parent_url"))
    return (reduce(DataFrame.unionByName, levels).join(nodes, "id").join(parents, "parent", "left")
            .select("url", F.col("depth").cast("int").alias("depth"), "parent_url"))
