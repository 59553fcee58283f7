"""Jobs over the crawl event stream, batch and streaming."""

from __future__ import annotations

from pyspark.sql import functions as F

from trawl import schemas
from trawl.jobs import params
from trawl.operators import events as ev, frontier as fr, scale
from trawl.session import kept_location, new_location
from trawl.sources import tables
from trawl.streaming import jobs as st, timers


def politeness_violations(spark, tables_dir):
    """Claims that started before their domain's last success plus its delay."""
    return ev.politeness_violations(tables.events(spark, tables_dir), tables.domain_info(spark, tables_dir))


def progress_windows(spark, tables_dir):
    """Event counts by kind per 30-second window."""
    return ev.progress_windows(tables.events(spark, tables_dir))


PROGRESS_WINDOWS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM crawl_events),
w AS (SELECT time_bucket(INTERVAL 30 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start, kind FROM e)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end,
  count(*) FILTER (WHERE kind = 'discovered') AS discovered,
  count(*) FILTER (WHERE kind = 'claimed') AS claimed,
  count(*) FILTER (WHERE kind = 'done') AS done,
  count(*) FILTER (WHERE kind = 'failed') AS failed,
  count(*) FILTER (WHERE kind = 'retry') AS retry,
  count(*) FILTER (WHERE kind = 'robots_denied') AS robots_denied,
  count(*) AS total
FROM w GROUP BY window_start
"""


def approx_domain_url_counts(spark, tables_dir):
    """Approximate distinct discovered URLs per domain."""
    return scale.approx_domain_url_counts(tables.events(spark, tables_dir))


def domain_backoff(spark, tables_dir, as_of=params.AS_OF, window_hours: int = params.BACKOFF_WINDOW_HOURS):
    """Domain-level backoff after 429/503 outcomes; the frontier snapshot gets ``until`` as next fetch time."""
    from trawl.jobs.frontier import write_snapshot
    backoff = scale.domain_backoff(tables.events(spark, tables_dir), as_of, window_hours)
    location = new_location(spark, "domain_backoff")
    backoff.write.mode("overwrite").parquet(location)
    backoff = spark.read.parquet(location)
    f = tables.frontier(spark, tables_dir)
    timers = backoff.select("domain", F.col("until").alias("next_at"))
    write_snapshot(spark, fr.advance_domain_timers(f, timers, keep_later=True), "frontier_backoff")
    return backoff


DOMAIN_BACKOFF_SQL = f"""
WITH h AS (
  SELECT domain, count(DISTINCT event_id) AS hits, max(ts) AS last_hit FROM crawl_events
  WHERE kind IN ('done', 'failed', 'retry') AND http_status IN (429, 503)
    AND ts > TIMESTAMPTZ '{params.AS_OF}+00' - INTERVAL 1 HOUR AND ts <= TIMESTAMPTZ '{params.AS_OF}+00'
  GROUP BY domain
)
SELECT domain, hits, last_hit, CAST(least(5000 * pow(3, hits - 1), 60000) AS BIGINT) AS backoff_ms,
       last_hit + to_milliseconds(CAST(least(5000 * pow(3, hits - 1), 60000) AS BIGINT)) AS until
FROM h
"""


def ingest_crawl_events(spark, tables_dir, state: str | None = None):
    """Append the distinct events of the stream to an event table partitioned by event date."""
    table = kept_location(spark, "events", state)
    checkpoint = kept_location(spark, "events_checkpoint", state)
    return st.ingest_events(spark, st.event_stream(spark, tables_dir), table, checkpoint)


def stream_dedup(spark, tables_dir, state: str | None = None):
    """Streaming first discovery of each URL."""
    return st.stream_dedup(spark, st.event_stream(spark, tables_dir), state=state)


def stream_domain_counts(spark, tables_dir, state: str | None = None):
    """Streaming event counts per domain and kind."""
    return st.stream_domain_counts(spark, st.event_stream(spark, tables_dir), state=state)


def stream_progress(spark, tables_dir, state: str | None = None):
    """Streaming event counts by kind per 30-second window."""
    return st.stream_progress(spark, st.event_stream(spark, tables_dir), state=state)


def stream_frontier(spark, tables_dir, state: str | None = None):
    """The whole frontier, kept as a table that follows the event stream."""
    return st.stream_frontier(spark, st.event_stream(spark, tables_dir), state=state)


def stream_politeness(spark, tables_dir, state: str | None = None):
    """Streaming politeness audit, equal to the batch audit under late data."""
    return timers.stream_politeness(spark, st.event_stream(spark, tables_dir), tables.domain_info(spark, tables_dir), state)


def stream_retry(spark, tables_dir, state: str | None = None):
    """Streaming retry schedule with early-claim flags, whether or not a retry has fallen due yet."""
    return timers.stream_retry(spark, st.event_stream(spark, tables_dir), state).drop("status")


def stream_stalled(spark, tables_dir, timeout_minutes: int = schemas.STALLED_MINUTES, state: str | None = None):
    """Streaming detection of claims with no outcome within the timeout."""
    return timers.stream_stalled(spark, st.event_stream(spark, tables_dir), timeout_minutes, state).drop("status")


def stream_seen_expiry(spark, tables_dir, expiry_seconds: int = 86_400, state: str | None = None):
    """Discovered URLs that go to the queue: each once, and again only after its entry has expired."""
    return timers.stream_seen(spark, st.event_stream(spark, tables_dir), expiry_seconds, state)
