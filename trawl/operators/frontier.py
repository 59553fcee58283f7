"""Frontier state transitions as pure DataFrame -> DataFrame functions.

The frontier is one row per URL with a status (pending, in_progress, done,
failed).  Every transition returns a new frontier (or the rows it would change);
callers write the result as a new snapshot, which also cuts lineage between
crawl rounds.  ``as_of`` stands for "now" and is always an explicit argument.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawl import schemas
from trawl.functions import urls
from trawl.functions.html import trimmed
from trawl.operators.fetch import is_retryable
from trawl.operators.ranking import global_rank


def ts(value) -> Column:
    """A timestamp literal; naive datetimes and strings are read as UTC."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def plus_ms(t: Column, ms: Column) -> Column:
    return F.timestamp_add("MILLISECOND", ms.cast("long"), t)


def backoff_ms(retry_count: Column) -> Column:
    """Retry backoff: min(5000 * 3^retry_count, 60000) milliseconds."""
    return F.least(F.lit(5000) * F.pow(F.lit(3), retry_count), F.lit(60000)).cast("long")


def conform(df: DataFrame) -> DataFrame:
    """Project onto the fixed 14-column frontier schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FRONTIER.fields])


# ---------------------------------------------------------------- queue reads

def eligible_work(frontier: DataFrame, as_of) -> DataFrame:
    """Pending rows due at ``as_of`` (equal counts as due)."""
    return frontier.filter((F.col("status") == "pending") & (F.col("next_fetch_at") <= ts(as_of)))


def claim(frontier: DataFrame, as_of, batch: int | None = 5, per_domain: int | None = 1,
          exclusive: bool = True) -> DataFrame:
    """Rows to claim: earliest due pending URLs, at most ``per_domain`` per domain.

    With ``exclusive`` a domain that has a row in progress is skipped.  Order is
    (next_fetch_at, url, id) within and across domains.  ``batch=None`` or
    ``per_domain=None`` lifts that limit.  The per-domain rank is a window with
    a rank filter, which Spark plans with a map-side group limit, so even a
    domain holding a third of the rows ships only ``per_domain`` rows per task.
    """
    due = eligible_work(frontier, as_of).filter(F.col("domain").isNotNull())
    if exclusive:
        busy = (frontier.filter(F.col("status") == "in_progress").filter(F.col("domain").isNotNull())
                .select("domain").distinct())
        due = due.join(busy, "domain", "left_anti")
    order = [F.col("next_fetch_at"), F.col("url"), F.col("id")]
    if per_domain is not None:
        w = Window.partitionBy("domain").orderBy(*order)
        due = due.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= per_domain).drop("_r")
    if batch is not None:
        due = due.orderBy(*order).limit(batch)
    return due


def claimed_rows(claimed: DataFrame, as_of) -> DataFrame:
    return claimed.select("id", "url", "domain", "depth", "parent_url", "retry_count",
                          ts(as_of).alias("claimed_at"))


def mark_claimed(frontier: DataFrame, claimed: DataFrame, as_of) -> DataFrame:
    """Set claimed rows to in_progress with updated_at = as_of."""
    ids = claimed.select(F.col("id").alias("_cid"), F.lit(True).alias("_claimed"))
    df = frontier.join(ids, frontier["id"] == ids["_cid"], "left")
    hit = F.coalesce(F.col("_claimed"), F.lit(False))
    return df.withColumn("status", F.when(hit, F.lit("in_progress")).otherwise(F.col("status"))) \
             .withColumn("updated_at", F.when(hit, ts(as_of)).otherwise(F.col("updated_at"))) \
             .drop("_cid", "_claimed")


def requeue_stalled(frontier: DataFrame, as_of, timeout_minutes: int = schemas.STALLED_MINUTES
                    ) -> DataFrame:
    """Claims older than the timeout go back to pending, error cleared; adds ``requeued``."""
    cutoff = F.timestamp_add("MINUTE", F.lit(-timeout_minutes), ts(as_of))
    stalled = (F.col("status") == "in_progress") & (F.col("updated_at") < cutoff)
    stalled = F.coalesce(stalled, F.lit(False))
    return (frontier.withColumn("requeued", stalled)
            .withColumn("status", F.when(stalled, F.lit("pending")).otherwise(F.col("status")))
            .withColumn("error", F.when(stalled, F.lit(None).cast("string")).otherwise(F.col("error"))))


def advance_domain_timers(frontier: DataFrame, next_at: DataFrame, keep_later: bool = False
                          ) -> DataFrame:
    """Set next_fetch_at of every pending row of a domain to that domain's ``next_at``.

    ``next_at`` has one row per domain (domain, next_at).  By default the new time
    replaces the old one even when earlier (it can shorten a retry backoff);
    ``keep_later`` keeps the later of the two.
    """
    df = frontier.join(next_at.select(F.col("domain").alias("_d"), "next_at"),
                       F.col("domain") == F.col("_d"), "left")
    new = F.greatest("next_fetch_at", "next_at") if keep_later else F.col("next_at")
    hit = (F.col("status") == "pending") & F.col("next_at").isNotNull()
    return df.withColumn("next_fetch_at", F.when(hit, new).otherwise(F.col("next_fetch_at"))) \
             .drop("_d", "next_at")


def domain_next_fetch(events: DataFrame, domain_info: DataFrame) -> DataFrame:
    """domain, next_at = latest 'done' event + the domain's crawl delay (1000 ms when unknown)."""
    last_done = (events.filter(F.col("kind") == "done").groupBy("domain")
                 .agg(F.max("ts").alias("last_done")))
    delays = domain_info.select(F.col("domain").alias("_d"), "crawl_delay_ms")
    df = last_done.join(delays, F.col("domain") == F.col("_d"), "left")
    delay = F.coalesce(F.col("crawl_delay_ms"), F.lit(schemas.DEFAULT_CRAWL_DELAY_MS))
    return df.select("domain", plus_ms(F.col("last_done"), delay).alias("next_at"))


# ---------------------------------------------------------------- outcomes

OUTCOME_KINDS = ["done", "failed", "robots_denied", "retry"]
ROBOTS_ERROR = "disallowed by robots.txt"


def latest_outcomes(events: DataFrame) -> DataFrame:
    """Per url, the outcome event with the latest ts (ties: largest event_id).

    Aggregated with ``max_by`` so hot URLs and repeated deliveries are combined
    map-side before the shuffle.
    """
    outcomes = events.filter(F.col("kind").isin(OUTCOME_KINDS))
    payload = F.struct("ts", "event_id", "kind", "http_status", "retry_count", "next_fetch_at")
    return (outcomes.groupBy("url")
            .agg(F.max_by(payload, F.struct("ts", "event_id")).alias("o"))
            .select("url", "o.*"))


def apply_outcome_events(frontier: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert each URL's latest outcome event into the frontier (newer than updated_at only)."""
    o = latest_outcomes(events)
    o = o.select(F.col("url").alias("_ou"), *[F.col(c).alias("_o_" + c) for c in o.columns if c != "url"])
    df = frontier.join(o, F.col("url") == F.col("_ou"), "left")
    kind = F.when(F.col("_o_ts") > F.col("updated_at"), F.col("_o_kind"))
    ots = F.col("_o_ts")
    final = kind.isin("done", "failed", "robots_denied")
    status = (F.when(kind == "done", F.lit("done")).when(kind.isin("failed", "robots_denied"), F.lit("failed"))
              .when(kind == "retry", F.lit("pending")).otherwise(F.col("status")))
    http = (F.when(kind == "done", F.col("_o_http_status"))
            .when(kind.isin("failed", "robots_denied"), F.coalesce(F.col("_o_http_status"), F.col("http_status")))
            .when(kind == "retry", F.col("_o_http_status")).otherwise(F.col("http_status")))
    error = (F.when(kind == "done", F.lit(None).cast("string"))
             .when(kind == "robots_denied", F.lit(ROBOTS_ERROR))
             .when(kind == "retry", F.lit(None).cast("string")).otherwise(F.col("error")))
    out = (df.withColumn("status", status)
           .withColumn("http_status", http.cast("int"))
           .withColumn("error", error)
           .withColumn("fetched_at", F.when(final, ots).otherwise(F.col("fetched_at")))
           .withColumn("updated_at", F.when(kind.isNotNull(), ots).otherwise(F.col("updated_at")))
           .withColumn("retry_count", F.when(kind == "retry", F.col("_o_retry_count"))
                       .otherwise(F.col("retry_count")).cast("int"))
           .withColumn("next_fetch_at", F.when(kind == "retry", F.col("_o_next_fetch_at"))
                       .otherwise(F.col("next_fetch_at"))))
    return conform(out)


def route_failures(claimed: DataFrame, captures: DataFrame, as_of,
                   max_retries: int = schemas.MAX_RETRIES) -> DataFrame:
    """Retry or final failure for claimed rows whose capture failed.

    ``captures`` has one row per url with ``status`` and ``error``.  Returns id,
    url, action, new_retry_count, http_status, next_fetch_at, error.
    """
    c = captures.select(F.col("url").alias("_cu"), F.col("status").alias("_cs"),
                        F.col("error").alias("_ce"))
    df = claimed.join(c, F.col("url") == F.col("_cu"), "inner").filter(is_retryable(F.col("_cs")))
    message = F.coalesce(F.col("_ce"), F.concat(F.lit("HTTP "), F.col("_cs").cast("string")))
    retry = F.col("retry_count") < max_retries
    status_or_null = F.when(F.col("_cs") != 0, F.col("_cs"))
    suffix = F.when(F.col("retry_count") > 0,
                    F.concat(F.lit(" (after "), F.col("retry_count").cast("string"), F.lit(" retries)"))
                    ).otherwise(F.lit(""))
    return df.select(
        "id", "url",
        F.when(retry, F.lit("retry")).otherwise(F.lit("failed")).alias("action"),
        F.when(retry, F.col("retry_count") + 1).otherwise(F.col("retry_count")).cast("int")
        .alias("new_retry_count"),
        F.when(retry, status_or_null).otherwise(F.coalesce(status_or_null, F.col("http_status")))
        .cast("int").alias("http_status"),
        F.when(retry, plus_ms(ts(as_of), backoff_ms(F.col("retry_count"))))
        .otherwise(F.col("next_fetch_at")).alias("next_fetch_at"),
        F.when(retry, F.lit(None).cast("string")).otherwise(F.concat(message, suffix)).alias("error"),
    )


# ---------------------------------------------------------------- inserts

def new_rows(df: DataFrame, as_of) -> DataFrame:
    """Fill the frontier columns of freshly discovered rows (url, depth, parent_url, domain, id)."""
    now = ts(as_of)
    if "id" not in df.columns:
        df = df.withColumn("id", F.lit(None).cast("long"))
    out = (df.withColumn("status", F.lit("pending"))
           .withColumn("discovered_at", now).withColumn("updated_at", now)
           .withColumn("next_fetch_at", now)
           .withColumn("fetched_at", F.lit(None).cast("timestamp"))
           .withColumn("http_status", F.lit(None).cast("int"))
           .withColumn("content_hash", F.lit(None).cast("string"))
           .withColumn("error", F.lit(None).cast("string"))
           .withColumn("retry_count", F.lit(0)))
    return conform(out)


def fresh_ids(df: DataFrame, frontier: DataFrame, order: str = "url", max_id: int | None = None
              ) -> DataFrame:
    """Give new rows ids above every id in the frontier.

    The rows are range-partitioned and sorted by ``order`` first, so the ids
    (max id + 1 + monotonically increasing id) are the same on every rerun of the
    same input.  The max id is a single scalar aggregate.
    """
    top = max_id if max_id is not None else frontier.agg(F.max("id").alias("m")).first()["m"]
    base = (top or 0) + 1
    return df.orderBy(order).withColumn("id", F.lit(base) + F.monotonically_increasing_id())


def normalized_candidates(candidates: DataFrame, href: str = "href", base: str | None = "parent_url"
                          ) -> DataFrame:
    """Candidates with ``url`` = N(href, base), ``domain`` and ``in_scope`` columns added."""
    df = urls.normalize_column(candidates, href, base, "url", keep_parts=True)
    df = df.withColumn("in_scope", urls.in_scope(F.col("url_parts"), F.col("url")))
    df = df.withColumn("domain", urls.url_host(F.col("url_parts")))
    return df.drop("url_parts")


def enqueue(frontier: DataFrame, candidates: DataFrame, as_of, max_depth: int = schemas.MAX_DEPTH,
            max_pages: int | None = schemas.MAX_PAGES, slots: str = "pre_dedup",
            order=("depth", "parent_url", "pos", "cand_id"), normalized: bool = False,
            frontier_rows: int | None = None, candidate_rows: int | None = None) -> DataFrame:
    """New frontier rows for candidate links not yet in the frontier.

    Candidates have href, parent_url (the base), depth, pos and cand_id.  Links
    are trimmed and normalised, out-of-scope and too-deep ones dropped.  With a
    page ceiling, ``slots = max_pages - frontier rows`` occurrences are kept in
    ``order`` *before* known URLs are removed (``slots='pre_dedup'``), or after
    (``'post_dedup'``, a strict ceiling).  The first kept occurrence of a URL
    wins.  The returned rows have no id yet (see :func:`fresh_ids`).  With ``normalized`` the
    hrefs are already canonical in-scope URLs (links extracted by the crawl) and are used as is.
    """
    if normalized:
        c = (candidates.withColumn("url", F.col("href"))
             .withColumn("domain", urls.url_host(urls.parse(F.col("url"))))
             .withColumn("in_scope", F.col("url").isNotNull()))
    else:
        c = normalized_candidates(candidates.withColumn("_href", F.col("href")), "_href", "parent_url")
    c = c.filter(F.col("url").isNotNull() & F.col("in_scope") & (F.col("depth") <= max_depth))
    ordering = [F.col(o) for o in order]
    known = frontier.select(F.col("url").alias("url")).distinct()
    free = None
    if max_pages is not None:
        total = frontier_rows if frontier_rows is not None else frontier.count()
        free = max(0, max_pages - total)
        bound = candidate_rows if candidate_rows is not None else candidates.count()
        if bound <= free:
            free = None  # every candidate fits under the ceiling: no ranking needed
    if free is not None and slots == "pre_dedup":
        c = global_rank(c, ordering).filter(F.col("_grank") < free).drop("_grank")
    c = c.join(known, "url", "left_anti")
    first = (c.groupBy("url")
             .agg(F.min_by(F.struct("depth", "parent_url", "domain"), F.struct(*ordering)).alias("f"),
                  F.min(F.struct(*ordering)).alias("_order"))
             .select("url", "f.depth", "f.parent_url", "f.domain", "_order"))
    if free is not None and slots == "post_dedup":
        first = global_rank(first, [F.col("_order")]).filter(F.col("_grank") < free).drop("_grank")
    return new_rows(first.drop("_order"), as_of)


def seed_rows(seeds: DataFrame, frontier: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """(new pending depth-0 rows for valid seeds not yet stored, rejected seeds).

    Seeds are trimmed and normalised without a base; they are not scope-filtered.
    """
    s = urls.normalize_column(seeds.withColumn("_raw", F.col("url")).drop("url"), "_raw", None, "url",
                              keep_parts=True)
    s = s.withColumn("domain", urls.url_host(F.col("url_parts"))).drop("url_parts")
    rejected = s.filter(F.col("url").isNull()).select("seed_id", F.col("_raw").alias("url"))
    valid = s.filter(F.col("url").isNotNull()).select("url", "domain").distinct()
    fresh = valid.join(frontier.select("url"), "url", "left_anti")
    rows = (fresh.withColumn("depth", F.lit(0)).withColumn("parent_url", F.lit(None).cast("string")))
    return new_rows(rows, as_of), rejected


# ---------------------------------------------------------------- data quality

def with_defaults(frontier: DataFrame, as_of) -> DataFrame:
    """Fill the declared defaults of missing values; nullable columns stay NULL."""
    now = ts(as_of)
    return (frontier.withColumn("status", F.coalesce("status", F.lit("pending")))
            .withColumn("depth", F.coalesce("depth", F.lit(0)))
            .withColumn("discovered_at", F.coalesce("discovered_at", now))
            .withColumn("updated_at", F.coalesce("updated_at", now))
            .withColumn("next_fetch_at", F.coalesce("next_fetch_at", now))
            .withColumn("retry_count", F.coalesce("retry_count", F.lit(0))))


def duplicate_urls(frontier: DataFrame) -> DataFrame:
    """url, copies, ids, statuses for URLs stored more than once."""
    return (frontier.groupBy("url")
            .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("id")).alias("ids"),
                 F.sort_array(F.collect_set("status")).alias("statuses"))
            .filter(F.col("copies") > 1))


def invalid_rows(frontier: DataFrame) -> DataFrame:
    """id, url, status, reasons for rows breaking the status enum or a NOT NULL column."""
    reasons = [F.when(~F.coalesce(F.col("status").isin(schemas.STATUSES), F.lit(False)),
                      F.lit("bad_status"))]
    reasons += [F.when(F.col(c).isNull(), F.lit("null_" + c)) for c in schemas.FRONTIER_REQUIRED]
    arr = F.array_sort(F.filter(F.array(*reasons), lambda r: r.isNotNull()))
    return (frontier.select("id", "url", "status", arr.alias("reasons"))
            .filter(F.size("reasons") > 0))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``after`` whose URL has another ``updated_at`` in ``before``; each has a URL once."""
    was = before.select("url", F.col("updated_at").alias("_was"))
    return after.join(was, "url").where(~F.col("updated_at").eqNullSafe(F.col("_was"))).drop("_was")


# ---------------------------------------------------------------- politeness ahead of time

def fetch_schedule(queue: DataFrame, delays: DataFrame, as_of, default_delay_ms: int = schemas.DEFAULT_CRAWL_DELAY_MS,
                   chunk_rows: int = 100_000) -> DataFrame:
    """id, url, domain, position, fetch_at: the earliest start of every queued URL under its domain's delay.

    The start at position i is the largest ``ready(j) + (i - j) * delay`` over all j up to i, a running
    maximum of ``ready(j) - j * delay``.  The queue is sorted once and cut into chunks of ``chunk_rows``;
    maxima run inside chunks, and the few of earlier chunks of a domain are carried in, so a domain
    with much of the queue is spread over many tasks.
    """
    known = delays.select(F.col("domain").alias("_domain"), F.col("crawl_delay_ms").alias("_delay"))
    rows = (queue.where(F.col("domain").isNotNull()).select("id", "url", F.lower("domain").alias("domain"), "next_fetch_at")
            .join(known, F.col("domain") == F.col("_domain"), "left"))
    delay = F.greatest(F.coalesce("_delay", F.lit(default_delay_ms)), F.lit(default_delay_ms)).cast("long") * 1000
    rows = rows.select("id", "url", "domain", "next_fetch_at", delay.alias("delay"),
                       F.unix_micros(F.greatest("next_fetch_at", ts(as_of))).alias("ready"))
    ranked = global_rank(rows, ["domain", "next_fetch_at", "url"], "place")
    ranked = ranked.withColumn("chunk", F.floor(F.col("place") / chunk_rows))
    # places count from the start of the chunk, and chunks from the start of the domain, so that products stay small
    ranked = ranked.withColumn("step", F.col("place") - F.col("chunk") * chunk_rows)
    lead = F.col("ready") - F.col("step") * F.col("delay")
    chunks = ranked.groupBy("domain", "chunk").agg(F.min("place").alias("first"), F.max(lead).alias("top"), F.first("delay").alias("wait"))
    domain = Window.partitionBy("domain")
    chunks = chunks.withColumn("start", F.min("first").over(domain))
    shift = (F.col("chunk") * chunk_rows - F.col("start")) * F.col("wait")
    earlier = domain.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("domain", "chunk", "start", (F.max(F.col("top") - shift).over(earlier) + shift).alias("carried"))
    inside = Window.partitionBy("domain", "chunk").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    timed = ranked.withColumn("top", F.max(lead).over(inside)).join(chunks, ["domain", "chunk"])
    return timed.select("id", "url", "domain", (F.col("place") - F.col("start") + 1).alias("position"),
                        F.timestamp_micros(F.greatest("top", "carried") + F.col("step") * F.col("delay")).alias("fetch_at"))


# ---------------------------------------------------------------- restart

def clean_snapshot(frontier: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): status trimmed and lower-cased; invalid statuses quarantined;
    one row per url (latest updated_at, ties smallest id)."""
    df = frontier.withColumn("status", F.lower(trimmed(F.col("status"))))
    valid = F.coalesce(F.col("status").isin(schemas.STATUSES), F.lit(False))
    quarantined = df.filter(~valid)
    w = Window.partitionBy("url").orderBy(F.col("updated_at").desc_nulls_last(), F.col("id"))
    kept = (df.filter(valid).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .drop("_rn"))
    return kept, quarantined
