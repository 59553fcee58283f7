"""Jobs over the frontier snapshot: queue reads, state transitions, statistics, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl import schemas
from trawl.functions import urls as U
from trawl.jobs import params
from trawl.operators import fetch, frontier as fr, graph, recrawl, stats
from trawl.operators.outcomes import classify
from trawl.operators.links import link_graph_edges, page_links
from trawl.plans import audit
from trawl.plans.crawl import read_snapshot, write_snapshot
from trawl.session import new_location
from trawl.sources import tables


# ---------------------------------------------------------------- queue

def eligible_work(spark, tables_dir, as_of=params.AS_OF):
    """Pending frontier rows due at the reporting time."""
    f = tables.frontier(spark, tables_dir)
    return fr.eligible_work(f, as_of).select("id", "url", "domain", "next_fetch_at", "retry_count")


ELIGIBLE_WORK_SQL = f"""
SELECT id, url, domain, next_fetch_at, retry_count FROM url_frontier
WHERE status = 'pending' AND next_fetch_at <= TIMESTAMPTZ '{params.AS_OF}+00'
"""


def claim_batch(spark, tables_dir, as_of=params.AS_OF, batch: int = 5, per_domain: int = 1):
    """Claim the next due URLs (one per idle domain) and write the snapshot with them in progress."""
    f = tables.frontier(spark, tables_dir)
    claimed = fr.claim(f, as_of, batch=batch, per_domain=per_domain)
    location = write_snapshot(spark, fr.mark_claimed(f, claimed, as_of), "frontier_claimed")
    snap = read_snapshot(spark, location)
    ids = claimed.select("id")
    return fr.claimed_rows(snap.join(ids, "id", "left_semi"), as_of)


CLAIM_BATCH_SQL = f"""
WITH busy AS (SELECT DISTINCT domain FROM url_frontier WHERE status = 'in_progress' AND domain IS NOT NULL),
due AS (
  SELECT * FROM url_frontier f
  WHERE status = 'pending' AND next_fetch_at <= TIMESTAMPTZ '{params.AS_OF}+00' AND domain IS NOT NULL
    AND domain NOT IN (SELECT domain FROM busy)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY domain ORDER BY next_fetch_at, url, id) AS r FROM due
)
SELECT id, url, domain, depth, parent_url, retry_count, TIMESTAMPTZ '{params.AS_OF}+00' AS claimed_at
FROM ranked WHERE r <= 1 ORDER BY next_fetch_at, url, id LIMIT 5
"""


def requeue_stalled(spark, tables_dir, as_of=params.AS_OF, timeout_minutes: int = schemas.STALLED_MINUTES):
    """Stalled claims back to pending; writes the requeued snapshot."""
    f = fr.requeue_stalled(tables.frontier(spark, tables_dir), as_of, timeout_minutes)
    location = write_snapshot(spark, f.drop("requeued"), "frontier_requeued")
    flags = f.select(F.col("id").alias("_id"), "requeued")
    snap = read_snapshot(spark, location)
    out = snap.join(flags, snap["id"] == flags["_id"], "inner")
    return out.select("id", "url", "status", "updated_at", "next_fetch_at", "error", "retry_count",
                      "requeued")


REQUEUE_STALLED_SQL = f"""
SELECT id, url,
  CASE WHEN s THEN 'pending' ELSE status END AS status, updated_at, next_fetch_at,
  CASE WHEN s THEN NULL ELSE error END AS error, retry_count, s AS requeued
FROM (SELECT *, coalesce(status = 'in_progress'
        AND updated_at < TIMESTAMPTZ '{params.AS_OF}+00' - INTERVAL 5 MINUTE, false) AS s FROM url_frontier)
"""


def advance_domain_timers(spark, tables_dir):
    """Push pending rows of recently fetched domains to last success plus delay."""
    f = tables.frontier(spark, tables_dir)
    next_at = fr.domain_next_fetch(tables.events(spark, tables_dir), tables.domain_info(spark, tables_dir))
    location = write_snapshot(spark, fr.advance_domain_timers(f, next_at), "frontier_timers")
    return read_snapshot(spark, location).select("id", "url", "domain", "status", "next_fetch_at")


ADVANCE_DOMAIN_TIMERS_SQL = """
WITH last_done AS (SELECT domain, max(ts) AS last_done FROM crawl_events WHERE kind = 'done' GROUP BY domain),
nxt AS (
  SELECT l.domain, l.last_done + to_milliseconds(coalesce(d.crawl_delay_ms, 1000)) AS next_at
  FROM last_done l LEFT JOIN domain_info d ON d.domain = l.domain
)
SELECT f.id, f.url, f.domain, f.status,
  CASE WHEN f.status = 'pending' AND n.next_at IS NOT NULL THEN n.next_at ELSE f.next_fetch_at END AS next_fetch_at
FROM url_frontier f LEFT JOIN nxt n ON n.domain = f.domain
"""


def backoff_schedule(spark, tables_dir, max_retries: int = schemas.MAX_RETRIES):
    """The retry backoff each frontier row would get now."""
    f = tables.frontier(spark, tables_dir)
    will = F.col("retry_count") < max_retries
    return f.select("id", "retry_count", will.alias("will_retry"),
                    F.when(will, fr.backoff_ms(F.col("retry_count"))).alias("backoff_ms"))


BACKOFF_SCHEDULE_SQL = """
SELECT id, retry_count, retry_count < 3 AS will_retry,
  CASE WHEN retry_count < 3 THEN CAST(least(5000 * pow(3, retry_count), 60000) AS BIGINT) END AS backoff_ms
FROM url_frontier
"""


def route_failures(spark, tables_dir, as_of=params.AS_OF, max_retries: int = schemas.MAX_RETRIES):
    """Retry or final failure for claimed URLs whose capture failed."""
    f = tables.frontier(spark, tables_dir)
    claimed = f.filter(F.col("status") == "in_progress")
    captures = fetch.latest_capture(tables.responses(spark, tables_dir)).select("url", "status", "error")
    return fr.route_failures(claimed, captures, as_of, max_retries)


ROUTE_FAILURES_SQL = f"""
WITH cap AS (
  SELECT url, status, error FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, resp_id DESC) AS r
    FROM fetch_responses) WHERE r = 1
), j AS (
  SELECT f.*, c.status AS cs, c.error AS ce FROM url_frontier f JOIN cap c ON c.url = f.url
  WHERE f.status = 'in_progress' AND (c.status = 429 OR c.status BETWEEN 500 AND 599 OR c.status = 0)
)
SELECT id, url,
  CASE WHEN retry_count < 3 THEN 'retry' ELSE 'failed' END AS action,
  CASE WHEN retry_count < 3 THEN retry_count + 1 ELSE retry_count END AS new_retry_count,
  CASE WHEN retry_count < 3 THEN (CASE WHEN cs <> 0 THEN cs END)
       ELSE coalesce(CASE WHEN cs <> 0 THEN cs END, http_status) END AS http_status,
  CASE WHEN retry_count < 3 THEN TIMESTAMPTZ '{params.AS_OF}+00'
         + to_milliseconds(CAST(least(5000 * pow(3, retry_count), 60000) AS BIGINT))
       ELSE next_fetch_at END AS next_fetch_at,
  CASE WHEN retry_count < 3 THEN NULL
       ELSE coalesce(ce, 'HTTP ' || CAST(cs AS VARCHAR))
            || CASE WHEN retry_count > 0 THEN ' (after ' || CAST(retry_count AS VARCHAR) || ' retries)' ELSE '' END
  END AS error
FROM j
"""


def classify_outcomes(spark, tables_dir):
    """Outcome class of each claimed URL (robots, capture, redirect, status, scope)."""
    f = tables.frontier(spark, tables_dir)
    claimed = f.filter(F.col("status") == "in_progress")
    cls = classify(claimed, tables.responses(spark, tables_dir), tables.domain_info(spark, tables_dir))
    return cls.drop("fetch_error")


# ---------------------------------------------------------------- statistics

def frontier_exhausted(spark, tables_dir):
    """Whether the crawl is over: nothing pending or in progress."""
    return stats.frontier_exhausted(tables.frontier(spark, tables_dir))


FRONTIER_EXHAUSTED_SQL = """
SELECT count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'in_progress') AS in_progress,
       count(*) FILTER (WHERE status IN ('pending', 'in_progress')) = 0 AS exhausted
FROM url_frontier
"""


def frontier_stats(spark, tables_dir, as_of=params.AS_OF):
    """Frontier state counts, retry-waiting rows and the deepest depth."""
    return stats.frontier_stats(tables.frontier(spark, tables_dir), as_of)


FRONTIER_STATS_SQL = f"""
SELECT count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'pending' AND retry_count > 0
                        AND next_fetch_at > TIMESTAMPTZ '{params.AS_OF}+00') AS pending_retry,
       count(*) FILTER (WHERE status = 'in_progress') AS in_progress,
       count(*) FILTER (WHERE status = 'done') AS done,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) AS total,
       CAST(coalesce(max(depth), 0) AS INTEGER) AS max_depth
FROM url_frontier
"""


def http_breakdown(spark, tables_dir):
    """HTTP status classes over processed frontier rows."""
    return stats.http_breakdown(tables.frontier(spark, tables_dir))


HTTP_BREAKDOWN_SQL = """
SELECT count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) AS s2xx,
       count(*) FILTER (WHERE http_status BETWEEN 300 AND 399) AS s3xx,
       count(*) FILTER (WHERE http_status BETWEEN 400 AND 499) AS s4xx,
       count(*) FILTER (WHERE http_status = 429) AS s429,
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS s5xx,
       count(*) FILTER (WHERE status = 'failed' AND http_status IS NULL) AS errors
FROM url_frontier WHERE status IN ('done', 'failed')
"""


def crawl_summary(spark, tables_dir, as_of=params.AS_OF, started_at=params.STARTED_AT):
    """The end-of-crawl summary row, written as the summary table."""
    summary = stats.crawl_summary(tables.frontier(spark, tables_dir), as_of, started_at)
    location = new_location(spark, "summary")
    summary.write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


CRAWL_SUMMARY_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE status = 'pending') AS pending,
         count(*) FILTER (WHERE status = 'pending' AND retry_count > 0
                          AND next_fetch_at > TIMESTAMPTZ '{params.AS_OF}+00') AS pending_retry,
         count(*) FILTER (WHERE status = 'in_progress') AS in_progress,
         count(*) FILTER (WHERE status = 'done') AS done,
         count(*) FILTER (WHERE status = 'failed') AS failed,
         CAST(coalesce(max(depth), 0) AS INTEGER) AS max_depth,
         count(*) FILTER (WHERE status IN ('done','failed') AND http_status BETWEEN 200 AND 299) AS s2xx,
         count(*) FILTER (WHERE status IN ('done','failed') AND http_status BETWEEN 300 AND 399) AS s3xx,
         count(*) FILTER (WHERE status IN ('done','failed') AND http_status BETWEEN 400 AND 499) AS s4xx,
         count(*) FILTER (WHERE status IN ('done','failed') AND http_status = 429) AS s429,
         count(*) FILTER (WHERE status IN ('done','failed') AND http_status BETWEEN 500 AND 599) AS s5xx,
         count(*) FILTER (WHERE status = 'failed' AND http_status IS NULL) AS http_errors
  FROM url_frontier
), d AS (
  SELECT CAST(floor(epoch(TIMESTAMPTZ '{params.AS_OF}+00') - epoch(TIMESTAMPTZ '{params.STARTED_AT}+00')) AS BIGINT) AS s
)
SELECT pending, pending_retry, in_progress, done, failed, max_depth, s2xx, s3xx, s4xx, s429, s5xx, http_errors,
       done + failed + pending + in_progress AS discovered, failed AS errors_shown,
       CASE WHEN s >= 60 THEN CAST(s // 60 AS VARCHAR) || 'm ' || CAST(s % 60 AS VARCHAR) || 's'
            ELSE CAST(s AS VARCHAR) || 's' END AS duration,
       (done + failed) > 0 AND s429 / (done + failed) > 0.10 AS rate_limit_warning
FROM c, d
"""


def rate_limit_warning(spark, tables_dir):
    """Share of rate-limited processed URLs per domain and overall."""
    return stats.rate_limit_warning(tables.frontier(spark, tables_dir))


RATE_LIMIT_WARNING_SQL = """
WITH p AS (SELECT * FROM url_frontier WHERE status IN ('done', 'failed')),
g AS (
  SELECT domain, count(*) AS processed, count(*) FILTER (WHERE http_status = 429) AS rate_limited
  FROM p WHERE domain IS NOT NULL GROUP BY domain
  UNION ALL
  SELECT NULL, count(*), count(*) FILTER (WHERE http_status = 429) FROM p HAVING count(*) > 0
)
SELECT domain, processed, rate_limited, CAST(rate_limited AS DOUBLE) / processed AS share,
       CAST(rate_limited AS DOUBLE) / processed > 0.10 AS warning
FROM g
"""


def domain_report(spark, tables_dir):
    """Per-domain states, HTTP classes, depth, crawl delay and warning."""
    return stats.domain_report(tables.frontier(spark, tables_dir), tables.domain_info(spark, tables_dir))


DOMAIN_REPORT_SQL = """
WITH g AS (
  SELECT domain,
    count(*) FILTER (WHERE status = 'pending') AS pending,
    count(*) FILTER (WHERE status = 'in_progress') AS in_progress,
    count(*) FILTER (WHERE status = 'done') AS done,
    count(*) FILTER (WHERE status = 'failed') AS failed,
    count(*) FILTER (WHERE status IN ('done','failed') AND http_status BETWEEN 200 AND 299) AS s2xx,
    count(*) FILTER (WHERE status IN ('done','failed') AND http_status BETWEEN 400 AND 499) AS s4xx,
    count(*) FILTER (WHERE status IN ('done','failed') AND http_status = 429) AS s429,
    count(*) FILTER (WHERE status IN ('done','failed') AND http_status BETWEEN 500 AND 599) AS s5xx,
    count(*) FILTER (WHERE status = 'failed' AND http_status IS NULL) AS errors,
    CAST(max(depth) AS INTEGER) AS max_depth
  FROM url_frontier WHERE domain IS NOT NULL GROUP BY domain
)
SELECT g.*, CAST(coalesce(d.crawl_delay_ms, 1000) AS INTEGER) AS crawl_delay_ms,
       coalesce(done + failed > 0 AND s429 / (done + failed) > 0.10, false) AS rate_limit_warning
FROM g LEFT JOIN domain_info d ON d.domain = g.domain
"""


# ---------------------------------------------------------------- data quality

def frontier_duplicate_urls(spark, tables_dir):
    """URLs stored more than once, with their ids and statuses."""
    return fr.duplicate_urls(tables.frontier(spark, tables_dir))


FRONTIER_DUPLICATE_URLS_SQL = """
SELECT url, count(*) AS copies, list_sort(list(id)) AS ids,
       list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)) AS statuses
FROM url_frontier GROUP BY url HAVING count(*) > 1
"""


def frontier_invalid_rows(spark, tables_dir):
    """Rows breaking the status enum or a required column, with reasons."""
    return fr.invalid_rows(tables.frontier(spark, tables_dir))


def frontier_defaults(spark, tables_dir, as_of=params.AS_OF):
    """Frontier rows with the declared defaults filled in."""
    return fr.with_defaults(tables.frontier(spark, tables_dir), as_of)


FRONTIER_DEFAULTS_SQL = f"""
SELECT id, url, domain, coalesce(status, 'pending') AS status, coalesce(depth, 0) AS depth, parent_url,
  coalesce(discovered_at, TIMESTAMPTZ '{params.AS_OF}+00') AS discovered_at,
  coalesce(updated_at, TIMESTAMPTZ '{params.AS_OF}+00') AS updated_at,
  coalesce(next_fetch_at, TIMESTAMPTZ '{params.AS_OF}+00') AS next_fetch_at,
  fetched_at, http_status, content_hash, error, coalesce(retry_count, 0) AS retry_count
FROM url_frontier
"""


def frontier_growth(spark, tables_dir):
    """Rows inserted, claimed, done, failed and retried per crawl round, from the stored snapshots."""
    return stats.frontier_growth(tables.round_snapshots(spark, tables_dir))


FRONTIER_GROWTH_SQL = """
WITH s AS (
  SELECT * FROM round_snapshots
  QUALIFY row_number() OVER (PARTITION BY round, url ORDER BY updated_at DESC, snap_id DESC) = 1
), r AS (
  SELECT round, lag(round) OVER (ORDER BY round) AS before FROM (SELECT DISTINCT round FROM round_snapshots)
), p AS (
  SELECT s.round, s.status, o.url IS NULL AS is_new, coalesce(s.updated_at > o.updated_at, false) AS claimed,
         s.retry_count > o.retry_count AS more
  FROM s JOIN r USING (round) LEFT JOIN s o ON o.round = r.before AND o.url = s.url
)
SELECT round, count(*) FILTER (WHERE is_new) AS inserted, count(*) FILTER (WHERE claimed) AS claimed,
       count(*) FILTER (WHERE claimed AND status = 'done') AS done,
       count(*) FILTER (WHERE claimed AND status = 'failed') AS failed,
       count(*) FILTER (WHERE claimed AND status = 'pending' AND more) AS retried
FROM p GROUP BY round
"""


# ---------------------------------------------------------------- inserts and outcomes

def enqueue_candidates(spark, tables_dir, as_of=params.AS_OF, max_depth: int = schemas.MAX_DEPTH,
                       max_pages: int = schemas.MAX_PAGES):
    """Insert new in-scope links into the frontier and write the new snapshot."""
    f = tables.frontier(spark, tables_dir)
    c = tables.candidates(spark, tables_dir)
    rows = fr.enqueue(f, c, as_of, max_depth=max_depth, max_pages=max_pages, slots="pre_dedup")
    rows = fr.fresh_ids(rows.drop("id"), f)
    new_loc = new_location(spark, "enqueued")
    fr.conform(rows).write.mode("overwrite").parquet(new_loc)
    inserted = read_snapshot(spark, new_loc)
    write_snapshot(spark, f.unionByName(inserted), "frontier_enqueued")
    return inserted


def apply_outcome_events(spark, tables_dir):
    """Upsert the latest outcome event of each URL into the frontier, writing the new snapshot."""
    f = fr.apply_outcome_events(tables.frontier(spark, tables_dir), tables.events(spark, tables_dir))
    return read_snapshot(spark, write_snapshot(spark, f, "frontier_outcomes"))


def dedup_exact(spark, tables_dir):
    """Distinct normalised in-scope candidate URLs the frontier does not hold, with occurrence counts."""
    c = fr.normalized_candidates(tables.candidates(spark, tables_dir).select("href", "parent_url"))
    c = c.filter(F.col("url").isNotNull() & F.col("in_scope"))
    counts = c.groupBy("url").agg(F.count(F.lit(1)).alias("occurrences"))
    known = tables.frontier(spark, tables_dir).select("url")
    return counts.join(known, "url", "left_anti")


def child_candidates(spark, tables_dir, max_depth: int = schemas.MAX_DEPTH):
    """Links of fetched pages as candidates one level deeper, parented by the claimed URL."""
    f = tables.frontier(spark, tables_dir).filter(F.col("status").isin("in_progress", "done"))
    responses = tables.responses(spark, tables_dir)
    rows = f.select("url", "depth")
    finals = fetch.resolve_redirects(rows, responses).filter(F.col("error").isNull()).select(F.col("url").alias("_ru"), "final_url")
    links = page_links(responses).select(F.col("url").alias("_src"), "link", "pos")
    df = (rows.join(finals, F.col("url") == F.col("_ru"), "inner")
          .join(links, F.col("final_url") == F.col("_src"), "inner"))
    df = df.select(F.col("link").alias("url"), (F.col("depth") + 1).cast("int").alias("depth"),
                   F.col("url").alias("parent_url"), F.col("pos").cast("int").alias("pos"))
    df = df.filter(F.col("depth") <= max_depth)
    return (df.groupBy("parent_url", "url")
            .agg(F.min_by(F.struct("depth", "pos"), F.struct("depth", "pos")).alias("m"))
            .select("url", "m.depth", "parent_url", "m.pos"))


# ---------------------------------------------------------------- redirects

def resolve_redirects(spark, tables_dir):
    """Each frontier URL followed through its captured redirects."""
    f = tables.frontier(spark, tables_dir)
    return fetch.resolve_redirects(f.select("url"), tables.responses(spark, tables_dir))


def redirect_scope_reject(spark, tables_dir):
    """Frontier URLs whose redirects end outside the crawl scope."""
    r = resolve_redirects(spark, tables_dir)
    r = r.filter(F.col("error").isNull() & F.col("final_status").isNotNull())
    r = r.filter(~U.in_scope_text(F.col("final_url")))
    return r.select("url", "final_url", "hops",
                    F.concat(F.lit("redirect led out of scope: "), F.col("final_url")).alias("error"))


def redirect_dedup(spark, tables_dir):
    """Frontier URLs grouped by the normalised page their redirects reach."""
    return recrawl.redirect_dedup(resolve_redirects(spark, tables_dir))


def page_clusters(spark, tables_dir):
    """Crawled URLs collapsed into pages: tied by redirects, canonical links or equal content."""
    captures = tables.all_captures(spark, tables_dir)
    resolved = fetch.resolve_redirects(tables.frontier(spark, tables_dir).select("url"), captures)
    canonical = link_graph_edges(captures).where("rel = 'canonical'")
    ties = (recrawl.redirect_targets(resolved).select(F.col("url").alias("a"), F.col("target").alias("b"))
            .union(canonical.select("src_url", "dst_url"))
            .union(recrawl.content_ties(captures)))
    return graph.clusters(ties)


def broken_links(spark, tables_dir):
    """Links (anchors) on captured pages whose target URL was found failed or missing."""
    anchors = link_graph_edges(tables.responses(spark, tables_dir)).where("rel = 'a'")
    return audit.broken_links(anchors, tables.frontier(spark, tables_dir))


def approx_seen_filter(spark, tables_dir, p: float = 0.001):
    """First tier of URL dedup: whether the frontier may hold a candidate URL, with the exact answer.

    URLs are compared by a hash into 1/p slots per frontier URL: never missing a known one, and
    taking about a share ``p`` of new ones for known.
    """
    known = tables.frontier(spark, tables_dir).select("url").where("url IS NOT NULL").distinct()
    slots = int(known.count() / p) + 1
    slot = F.pmod(F.xxhash64("url"), F.lit(slots))
    taken = known.select(slot.alias("slot"), F.lit(True).alias("maybe")).distinct()
    c = fr.normalized_candidates(tables.candidates(spark, tables_dir).select("href", "parent_url"))
    urls = c.where(F.col("url").isNotNull() & F.col("in_scope")).select("url").distinct()
    return (urls.withColumn("slot", slot).join(taken, "slot", "left")
            .join(known.withColumn("exact", F.lit(True)), "url", "left")
            .select("url", F.coalesce("maybe", F.lit(False)).alias("maybe_seen"),
                    F.coalesce("exact", F.lit(False)).alias("exact_seen")))
