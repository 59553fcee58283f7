"""Crawl statistics: one-scan filtered aggregates over a frontier snapshot.

Every statistic is a ``count_if`` inside a single ``agg``, so a snapshot is
read once and Spark combines partial counts map-side (partial + final hash
aggregate) whatever the domain skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawl.operators.frontier import ts

RATE_LIMIT_SHARE = 0.10


def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def status_counts(as_of) -> dict[str, Column]:
    status = F.col("status")
    pending = status == "pending"
    return {
        "pending": _count(pending),
        "pending_retry": _count(pending & (F.col("retry_count") > 0) & (F.col("next_fetch_at") > ts(as_of))),
        "in_progress": _count(status == "in_progress"),
        "done": _count(status == "done"),
        "failed": _count(status == "failed"),
    }


def http_counts() -> dict[str, Column]:
    processed = F.col("status").isin("done", "failed")
    code = F.col("http_status")
    return {
        "s2xx": _count(processed & code.between(200, 299)),
        "s3xx": _count(processed & code.between(300, 399)),
        "s4xx": _count(processed & code.between(400, 499)),
        "s429": _count(processed & (code == 429)),
        "s5xx": _count(processed & code.between(500, 599)),
        "http_errors": _count((F.col("status") == "failed") & code.isNull()),
    }


def max_depth() -> Column:
    return F.coalesce(F.max("depth"), F.lit(0)).cast("int").alias("max_depth")


def frontier_stats(frontier: DataFrame, as_of) -> DataFrame:
    c = status_counts(as_of)
    return frontier.agg(*[v.alias(k) for k, v in c.items()], F.count(F.lit(1)).alias("total"),
                        max_depth())


def http_breakdown(frontier: DataFrame) -> DataFrame:
    c = http_counts()
    c["errors"] = c.pop("http_errors")
    return frontier.agg(*[v.alias(k) for k, v in c.items()])


def frontier_exhausted(frontier: DataFrame) -> DataFrame:
    df = frontier.agg(_count(F.col("status") == "pending").alias("pending"),
                      _count(F.col("status") == "in_progress").alias("in_progress"))
    return df.withColumn("exhausted", (F.col("pending") + F.col("in_progress")) == 0)


def duration_text(seconds: Column) -> Column:
    """'Mm Ss' from 60 seconds on, else 'Ss'."""
    return F.when(seconds >= 60, F.format_string("%dm %ds", F.floor(seconds / 60).cast("long"),
                                                 (seconds % 60).cast("long"))
                  ).otherwise(F.format_string("%ds", seconds.cast("long")))


def crawl_summary(frontier: DataFrame, as_of, started_at) -> DataFrame:
    """The end-of-crawl summary row: counts, HTTP classes, discovered, errors, duration, warning."""
    c = {**status_counts(as_of), "max_depth": None, **http_counts()}
    aggs = [v.alias(k) for k, v in c.items() if v is not None] + [max_depth()]
    df = frontier.agg(*aggs)
    seconds = F.floor((F.unix_micros(ts(as_of)) - F.unix_micros(ts(started_at))) / 1_000_000)
    processed = F.col("done") + F.col("failed")
    return df.select(
        "pending", "pending_retry", "in_progress", "done", "failed", "max_depth",
        "s2xx", "s3xx", "s4xx", "s429", "s5xx", "http_errors",
        (F.col("done") + F.col("failed") + F.col("pending") + F.col("in_progress")).alias("discovered"),
        F.col("failed").alias("errors_shown"),
        duration_text(seconds).alias("duration"),
        ((processed > 0) & (F.col("s429") / processed > RATE_LIMIT_SHARE)).alias("rate_limit_warning"),
    )


def rate_limit_warning(frontier: DataFrame) -> DataFrame:
    """Per domain, plus one overall row with domain NULL: processed, rate_limited, share, warning."""
    processed = frontier.filter(F.col("status").isin("done", "failed"))
    aggs = [F.count(F.lit(1)).alias("processed"), _count(F.col("http_status") == 429).alias("rate_limited")]
    per_domain = processed.filter(F.col("domain").isNotNull()).groupBy("domain").agg(*aggs)
    overall = processed.agg(*aggs).select(F.lit(None).cast("string").alias("domain"), "*")
    overall = overall.filter(F.col("processed") > 0)
    df = per_domain.unionByName(overall)
    share = (F.col("rate_limited") / F.col("processed")).cast("double")
    return df.withColumn("share", share).withColumn("warning", F.col("share") > RATE_LIMIT_SHARE)


def domain_report(frontier: DataFrame, domain_info: DataFrame, default_delay: int = 1000) -> DataFrame:
    """Per-domain frontier states, HTTP classes, depth, crawl delay and rate-limit warning."""
    processed = F.col("status").isin("done", "failed")
    code = F.col("http_status")
    df = (frontier.filter(F.col("domain").isNotNull()).groupBy("domain").agg(
        _count(F.col("status") == "pending").alias("pending"),
        _count(F.col("status") == "in_progress").alias("in_progress"),
        _count(F.col("status") == "done").alias("done"),
        _count(F.col("status") == "failed").alias("failed"),
        _count(processed & code.between(200, 299)).alias("s2xx"),
        _count(processed & code.between(400, 499)).alias("s4xx"),
        _count(processed & (code == 429)).alias("s429"),
        _count(processed & code.between(500, 599)).alias("s5xx"),
        _count((F.col("status") == "failed") & code.isNull()).alias("errors"),
        F.max("depth").cast("int").alias("max_depth")))
    delays = domain_info.select(F.col("domain").alias("_d"), "crawl_delay_ms")
    df = df.join(delays, F.col("domain") == F.col("_d"), "left").drop("_d")
    done_failed = F.col("done") + F.col("failed")
    return df.select(
        "domain", "pending", "in_progress", "done", "failed", "s2xx", "s4xx", "s429", "s5xx", "errors",
        "max_depth", F.coalesce("crawl_delay_ms", F.lit(default_delay)).cast("int").alias("crawl_delay_ms"),
        F.coalesce((done_failed > 0) & (F.col("s429") / done_failed > RATE_LIMIT_SHARE), F.lit(False))
        .alias("rate_limit_warning"))


def frontier_growth(snapshots: DataFrame) -> DataFrame:
    """round, inserted, claimed, done, failed, retried: each stored round against the one before it.

    A URL's rows are put in round order, so that one shuffle by URL compares every pair of rounds.
    """
    rounds = snapshots.select("round").distinct().withColumn(
        "before", F.lag("round").over(Window.orderBy("round")))          # one row a round, not a URL
    newest = F.struct("updated_at", "snap_id")
    rows = snapshots.groupBy("url", "round").agg(
        F.max_by(F.struct("status", "retry_count", "updated_at"), newest).alias("now"))
    by_round = Window.partitionBy("url").orderBy("round")
    rows = (rows.withColumn("last_round", F.lag("round").over(by_round)).withColumn("last", F.lag("now").over(by_round))
            .join(F.broadcast(rounds), "round"))
    kept = F.coalesce(F.col("last_round") == F.col("before"), F.lit(False))
    claimed = kept & (F.col("now.updated_at") > F.col("last.updated_at"))
    retried = (F.col("now.status") == "pending") & (F.col("now.retry_count") > F.col("last.retry_count"))
    return rows.groupBy("round").agg(
        F.count_if(~kept).alias("inserted"), F.count_if(claimed).alias("claimed"),
        F.count_if(claimed & (F.col("now.status") == "done")).alias("done"),
        F.count_if(claimed & (F.col("now.status") == "failed")).alias("failed"),
        F.count_if(claimed & retried).alias("retried"))
