"""Fixed schemas of the crawl tables and the frontier's declared defaults."""

from __future__ import annotations

from pyspark.sql import types as T

FRONTIER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("parent_url", T.StringType()),
    T.StructField("discovered_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("next_fetch_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_hash", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("retry_count", T.IntegerType()),
])
FRONTIER_COLUMNS = [f.name for f in FRONTIER.fields]

RESPONSES = T.StructType([
    T.StructField("resp_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("content_length", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("retry_count", T.IntegerType()),
    T.StructField("next_fetch_at", T.TimestampType()),
    T.StructField("worker_id", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CANDIDATES = T.StructType([
    T.StructField("cand_id", T.LongType()),
    T.StructField("parent_url", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("found_at", T.TimestampType()),
])

DOMAIN_INFO = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("robots_txt", T.StringType()),
    T.StructField("crawl_delay_ms", T.IntegerType()),
    T.StructField("is_allowed", T.BooleanType()),
    T.StructField("fetched_at", T.TimestampType()),
])
DOMAIN_INFO_COLUMNS = [f.name for f in DOMAIN_INFO.fields]

ROBOTS_CAPTURES = T.StructType([
    T.StructField("cap_id", T.LongType()),
    T.StructField("domain", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("robots_txt", T.StringType()),
])

SITEMAP_DOCS = T.StructType([
    T.StructField("sm_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SEEDS = T.StructType([
    T.StructField("seed_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

REGION_OWNERS = T.StructType([
    T.StructField("bucket", T.IntegerType()),
    T.StructField("region", T.StringType()),
])

# One cache row per domain as a crawler node holds it.
NODE_DOMAIN_INFO = T.StructType([T.StructField("cache_id", T.LongType()), *DOMAIN_INFO.fields])

# The whole frontier after each crawl round.
ROUND_SNAPSHOTS = T.StructType([
    T.StructField("snap_id", T.LongType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("retry_count", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

TABLES = {
    "url_frontier": FRONTIER,
    "fetch_responses": RESPONSES,
    "crawl_events": EVENTS,
    "link_candidates": CANDIDATES,
    "domain_info": DOMAIN_INFO,
    "robots_captures": ROBOTS_CAPTURES,
    "sitemap_docs": SITEMAP_DOCS,
    "seed_urls": SEEDS,
    "region_owners": REGION_OWNERS,
    "redirect_captures": RESPONSES,
    "node_domain_info": NODE_DOMAIN_INFO,
    "round_snapshots": ROUND_SNAPSHOTS,
}

# Frontier status values allowed by the table's check constraint.
STATUSES = ["pending", "in_progress", "done", "failed"]

# Columns the frontier declares NOT NULL (besides the status check).
FRONTIER_REQUIRED = ["url", "domain", "depth", "discovered_at", "updated_at",
                     "next_fetch_at", "retry_count"]

# Crawl policy defaults.
DEFAULT_CRAWL_DELAY_MS = 1000
MAX_DEPTH = 10
MAX_PAGES = 10_000
MAX_RETRIES = 3
MAX_BODY_BYTES = 5_242_880
STALLED_MINUTES = 5
MAX_REDIRECTS = 10
ROBOTS_TTL_HOURS = 24
USER_AGENT_TOKEN = "ExampleComCrawler"
