"""Operators for running the frontier across many workers and regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawl.operators.frontier import ts, plus_ms

BUCKETS = 256


def domain_bucket(domain: Column) -> Column:
    """0..255: the first two hex digits of the MD5 of the lower-cased domain (portable across engines)."""
    return F.conv(F.substring(F.md5(F.lower(domain)), 1, 2), 16, 10).cast("int")


def worker_of(bucket: Column, workers: int) -> Column:
    """Contiguous bucket ranges per worker: floor(bucket * n / 256)."""
    return F.floor(bucket * workers / BUCKETS).cast("int")


def domain_buckets(frontier: DataFrame, workers: int = 16) -> DataFrame:
    df = frontier.filter(F.col("domain").isNotNull()).select(F.lower("domain").alias("domain"))
    counts = df.groupBy("domain").agg(F.count(F.lit(1)).alias("urls"))
    b = domain_bucket(F.col("domain"))
    return counts.select("domain", b.alias("bucket"), worker_of(b, workers).alias("worker"), "urls")


def region_routing(frontier: DataFrame, region_owners: DataFrame) -> DataFrame:
    """id, url, domain, bucket, region.  The owner map has one row per bucket (at most 256),
    a proven bound, so it is broadcast."""
    owners = (region_owners.filter(F.col("bucket").between(0, BUCKETS - 1))
              .select(F.col("bucket").alias("_b"), "region"))
    df = frontier.select("id", "url", "domain", domain_bucket(F.col("domain")).alias("bucket"))
    return (df.join(F.broadcast(owners), F.col("bucket") == F.col("_b"), "left")
            .select("id", "url", "domain", "bucket", "region"))


def partition_depth(frontier: DataFrame, workers: int = 16) -> DataFrame:
    """worker, status, is_total, rows: queue length per worker and status plus per-worker totals."""
    w = F.when(F.col("domain").isNull(), F.lit(-1)).otherwise(worker_of(domain_bucket(F.col("domain")), workers))
    df = frontier.select(w.alias("worker"), "status")
    rolled = (df.rollup("worker", "status")
              .agg(F.count(F.lit(1)).alias("rows"), F.grouping("worker").alias("_gw"),
                   F.grouping("status").alias("_gs")))
    return (rolled.filter(F.col("_gw") == 0)
            .select("worker", "status", (F.col("_gs") == 1).alias("is_total"), "rows"))


def approx_domain_url_counts(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """domain, approx_urls: HLL sketch estimate of distinct discovered URLs per domain.

    Sketches merge map-side, so a hot domain costs one small sketch per task in
    the shuffle; small sets are counted exactly by the sketch's exact modes.
    """
    d = events.filter(F.col("kind") == "discovered")
    return (d.groupBy("domain").agg(F.hll_sketch_agg("url", lg_k).alias("_s"))
            .select("domain", F.round(F.hll_sketch_estimate("_s")).cast("long").alias("approx_urls")))


RATE_LIMIT_STATUSES = [429, 503]


def domain_backoff(events: DataFrame, as_of, window_hours: int = 1) -> DataFrame:
    """domain, hits, last_hit, backoff_ms, until for domains rate limited or unavailable lately."""
    now = ts(as_of)
    start = F.timestamp_add("HOUR", F.lit(-window_hours), now)
    hits = (events.filter(F.col("kind").isin("done", "failed", "retry")
                          & F.col("http_status").isin(RATE_LIMIT_STATUSES)
                          & (F.col("ts") > start) & (F.col("ts") <= now))
            .groupBy("domain")
            .agg(F.count_distinct("event_id").alias("hits"), F.max("ts").alias("last_hit")))
    backoff = F.least(F.lit(5000) * F.pow(F.lit(3), F.col("hits") - 1), F.lit(60000)).cast("long")
    return (hits.withColumn("backoff_ms", backoff)
            .withColumn("until", plus_ms(F.col("last_hit"), F.col("backoff_ms"))))


def balanced_ranges(loads: list[int], workers: int) -> list[tuple[int, int]]:
    """The (first, last) places of ``workers`` neighbouring ranges with the smallest possible largest load.

    A limit on the load is met by filling each range up to it.  The smallest limit that needs no more
    ranges than there are workers is found by bisection; ranges then close early where places would run out.
    """
    if not 1 <= workers <= len(loads):
        raise ValueError(f"{len(loads)} buckets cannot be split between {workers} workers")

    def fill(limit: int) -> list[tuple[int, int]]:
        ranges, first, held = [], 0, 0
        for at, load in enumerate(loads):
            rest_needed = workers - len(ranges) - 1            # every later worker gets a bucket too
            if at > first and (held + load > limit or len(loads) - at <= rest_needed):
                ranges.append((first, at - 1))
                first, held = at, 0
            held += load
        return [*ranges, (first, len(loads) - 1)]

    low, high = max(loads), sum(loads)
    while low < high:
        middle = (low + high) // 2
        if len(fill(middle)) <= workers:
            high = middle
        else:
            low = middle + 1
    return fill(low)


def worker_ranges(frontier: DataFrame, workers: int = 16) -> DataFrame:
    """worker, first_bucket, last_bucket, load: a range of domain buckets for each worker.

    Open work is counted per bucket in one aggregation; only these 256 counts are split on the driver.
    """
    open_work = frontier.where(F.col("status").isin("pending", "in_progress") & F.col("domain").isNotNull())
    counted = open_work.groupBy(domain_bucket(F.col("domain")).alias("bucket")).count().collect()
    loads = [0] * BUCKETS
    for row in counted:
        loads[row["bucket"]] = row["count"]
    rows = [(i, first, last, sum(loads[first:last + 1])) for i, (first, last) in enumerate(balanced_ranges(loads, workers))]
    return frontier.sparkSession.createDataFrame(rows, "worker int, first_bucket int, last_bucket int, load long")
