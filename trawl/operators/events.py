"""Batch audits over the crawl event stream (the streaming jobs reuse them per key)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trawl import schemas

KINDS = ["discovered", "claimed", "done", "failed", "retry", "robots_denied"]
OUTCOME_KINDS = ["done", "failed", "retry", "robots_denied"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id (repeated deliveries are identical copies)."""
    return events.dropDuplicates(["event_id"])


def last_done_before(claims: DataFrame, dones: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """claims + ``last_done``: latest done ts of the same domain strictly before the claim.

    An as-of join split by time slice so that a hot domain is spread over many
    tasks: (1) the latest done per (domain, slice), (2) a running max over the
    small per-slice table gives what earlier slices carry in, (3) inside each
    (domain, slice) a window finds the latest done before each claim.
    """
    def slice_of(c):
        return F.floor(F.unix_seconds(c) / slice_seconds)

    c = claims.withColumn("_slice", slice_of(F.col("ts"))).withColumn("_is_done", F.lit(0))
    d = (dones.select("domain", "ts").withColumn("_slice", slice_of(F.col("ts")))
         .withColumn("_is_done", F.lit(1)))
    per_slice = (d.groupBy("domain", "_slice").agg(F.max("ts").alias("_slice_max"))
                 .unionByName(c.select("domain", "_slice").distinct()
                              .withColumn("_slice_max", F.lit(None).cast("timestamp")))
                 .groupBy("domain", "_slice").agg(F.max("_slice_max").alias("_slice_max")))
    earlier = Window.partitionBy("domain").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select("domain", "_slice", F.max("_slice_max").over(earlier).alias("_carry"))

    rows = c.unionByName(d, allowMissingColumns=True)
    w = (Window.partitionBy("domain", "_slice").orderBy("ts", "_is_done")
         .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_in_slice", F.max(F.when(F.col("_is_done") == 1, F.col("ts"))).over(w))
    rows = rows.filter(F.col("_is_done") == 0).join(carry, ["domain", "_slice"], "left")
    return (rows.withColumn("last_done", F.greatest("_in_slice", "_carry"))
            .drop("_slice", "_is_done", "_in_slice", "_carry"))


def politeness_violations(events: DataFrame, domain_info: DataFrame,
                          default_delay_ms: int = schemas.DEFAULT_CRAWL_DELAY_MS) -> DataFrame:
    """Claims that started before their domain's last success plus its crawl delay."""
    e = distinct_events(events)
    claims = e.filter(F.col("kind") == "claimed").select("event_id", "domain", "url", "ts")
    dones = e.filter(F.col("kind") == "done").select("domain", "ts")
    df = last_done_before(claims, dones)
    delays = domain_info.select(F.col("domain").alias("_d"), "crawl_delay_ms")
    df = df.join(delays, F.col("domain") == F.col("_d"), "left")
    delay = F.coalesce(F.col("crawl_delay_ms"), F.lit(default_delay_ms)).cast("int")
    gap_us = F.unix_micros("ts") - F.unix_micros("last_done")
    df = df.select("event_id", "domain", "url", "ts", "last_done",
                   F.floor(gap_us / 1000).cast("long").alias("gap_ms"), delay.alias("delay_ms"))
    return df.filter(F.col("last_done").isNotNull()
                     & (F.unix_micros("ts") < F.unix_micros("last_done") + F.col("delay_ms").cast("long") * 1000))


def window_counts(events: DataFrame, seconds: int = 30) -> DataFrame:
    """window_start, window_end and per-kind counts of events in epoch-aligned tumbling windows."""
    w = F.window("ts", f"{seconds} seconds")
    counts = [F.count_if(F.col("kind") == k).alias(k) for k in KINDS]
    return (events.groupBy(w.alias("w")).agg(*counts, F.count(F.lit(1)).alias("total"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *KINDS, "total"))


def progress_windows(events: DataFrame, seconds: int = 30) -> DataFrame:
    return window_counts(distinct_events(events), seconds)


def domain_kind_counts(events: DataFrame) -> DataFrame:
    return (distinct_events(events).groupBy("domain", "kind")
            .agg(F.count(F.lit(1)).alias("events"), F.max("ts").alias("last_ts")))


def first_discoveries(events: DataFrame) -> DataFrame:
    """url, first_ts, event_id, domain of each URL's earliest discovery (ties: smallest event_id)."""
    d = events.filter(F.col("kind") == "discovered")
    return (d.groupBy("url")
            .agg(F.min(F.struct("ts", "event_id", "domain")).alias("f"))
            .select("url", F.col("f.ts").alias("first_ts"), F.col("f.event_id").alias("event_id"),
                    F.col("f.domain").alias("domain")))


def stalled_claims(events: DataFrame, timeout_minutes: int = schemas.STALLED_MINUTES) -> DataFrame:
    """Claims with no outcome event of the same URL within [claim ts, claim ts + timeout].

    One running minimum per URL, from the newest event back, finds the first outcome at or after
    each claim (outcomes of the same ts come before the claim in this order, so they count).
    """
    e = distinct_events(events).filter(F.col("kind").isin(["claimed"] + OUTCOME_KINDS))
    is_outcome = F.col("kind").isin(OUTCOME_KINDS)
    w = (Window.partitionBy("url").orderBy(F.desc("ts"), is_outcome.cast("int").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    e = e.withColumn("_next_outcome", F.min(F.when(is_outcome, F.col("ts"))).over(w))
    deadline = F.timestamp_add("MINUTE", F.lit(timeout_minutes), F.col("ts"))
    answered = F.coalesce(F.col("_next_outcome") <= deadline, F.lit(False))
    return (e.filter((F.col("kind") == "claimed") & ~answered)
            .select("event_id", "url", "domain", F.col("ts").alias("claimed_at"),
                    deadline.alias("stalled_at")))


def retry_schedule(events: DataFrame) -> DataFrame:
    """One row per retry event with due_at and early_claim (a claim after it but before due).

    One running minimum per URL, from the newest event back, finds the first claim strictly after
    each retry (claims of the same ts come behind the retry in this order, so they do not count).
    """
    e = distinct_events(events).filter(F.col("kind").isin("retry", "claimed"))
    is_retry = (F.col("kind") == "retry").cast("int")
    w = (Window.partitionBy("url").orderBy(F.desc("ts"), is_retry.desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    e = e.withColumn("_next_claim", F.min(F.when(F.col("kind") == "claimed", F.col("ts"))).over(w))
    early = F.coalesce(F.col("_next_claim") < F.col("next_fetch_at"), F.lit(False))
    return (e.filter(F.col("kind") == "retry")
            .select("event_id", "url", "domain", "retry_count", F.col("ts").alias("retried_at"),
                    F.col("next_fetch_at").alias("due_at"), early.alias("early_claim")))
