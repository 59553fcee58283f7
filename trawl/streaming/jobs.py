"""Structured Streaming jobs over the crawl event stream.

All jobs read the event table as a file stream under its fixed schema and run
with ``trigger(availableNow=True)``: they process everything that has arrived,
checkpoint, and stop, so a scheduler can rerun them and a restart continues
from the checkpoint.  Writes go to folders keyed by the micro-batch id and are
overwritten when a batch is replayed, which makes every sink exactly-once.

Repeated deliveries are identical rows, dropped by their event_id however late they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl import schemas
from trawl.operators import events as ev
from trawl.session import kept_location
from trawl.sources import tables

FRONTIER_TABLE = "streamed_frontier"
STREAMED_FRONTIER = T.StructType([schemas.FRONTIER[c] for c in (
    "url", "status", "discovered_at", "updated_at", "next_fetch_at", "http_status", "retry_count")]
    + [T.StructField("claims", T.LongType())])


def event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_stream(spark, tables_dir, "crawl_events")


def deduplicated(stream: DataFrame) -> DataFrame:
    """Each event once, however late or out of order its files arrive; the state keeps every event id."""
    return stream.dropDuplicates(["event_id"])


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ---------------------------------------------------------------- ingestion

def ingest_events(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append distinct events to ``table``, partitioned by event date."""
    out = deduplicated(stream).withColumn("event_date", F.to_date("ts"))
    _run(out.writeStream.format("parquet").option("path", table).partitionBy("event_date")
         .outputMode("append"), checkpoint)
    cols = [f.name for f in schemas.EVENTS.fields]
    stored = T.StructType(list(schemas.EVENTS.fields) + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(stored).parquet(table).select(*cols)


# ---------------------------------------------------------------- upserted aggregates

def _epoch_writer(folder: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/epoch={epoch_id}")
    return write


def _with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])


def latest_per_key(spark: SparkSession, folder: str, keys: list[str], schema: T.StructType
                   ) -> DataFrame:
    """The newest version of each key among the per-batch upserts in ``folder``."""
    df = spark.read.schema(_with_epoch(schema)).parquet(folder)
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return (df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .drop("_rn", "epoch"))


def upserted_aggregate(spark: SparkSession, aggregated: DataFrame, keys: list[str], name: str,
                       state: str | None = None) -> DataFrame:
    """Run a stateful streaming aggregation in update mode; each batch's changed rows are
    written as a new version, and the result is the newest version per key.  Given the same
    ``state`` folder again, the next run continues where the last one stopped."""
    folder = kept_location(spark, name, state)
    checkpoint = kept_location(spark, name + "_checkpoint", state)
    _run(aggregated.writeStream.outputMode("update").foreachBatch(_epoch_writer(folder)), checkpoint)
    return latest_per_key(spark, folder, keys, aggregated.schema)


def stream_dedup(spark: SparkSession, stream: DataFrame, state: str | None = None) -> DataFrame:
    """url, first_ts, event_id, domain: each URL's first discovery; a late earlier discovery replaces it."""
    d = stream.filter(F.col("kind") == "discovered")
    agg = d.groupBy("url").agg(F.min(F.struct("ts", "event_id", "domain")).alias("f")).select(
        "url", F.col("f.ts").alias("first_ts"), F.col("f.event_id").alias("event_id"),
        F.col("f.domain").alias("domain"))
    return upserted_aggregate(spark, agg, ["url"], "first_discoveries", state=state)


def stream_domain_counts(spark: SparkSession, stream: DataFrame, state: str | None = None) -> DataFrame:
    agg = (deduplicated(stream).groupBy("domain", "kind")
           .agg(F.count(F.lit(1)).alias("events"), F.max("ts").alias("last_ts")))
    return upserted_aggregate(spark, agg, ["domain", "kind"], "domain_counts", state=state)


def stream_progress(spark: SparkSession, stream: DataFrame, seconds: int = 30, state: str | None = None) -> DataFrame:
    """Per 30-second event-time window, counts by kind; late events still count (update mode,
    one state row per window, so state grows with the time span, not the data)."""
    agg = ev.window_counts(deduplicated(stream), seconds)
    return upserted_aggregate(spark, agg, ["window_start"], "progress", state=state)


def stream_frontier(spark: SparkSession, stream: DataFrame, state: str | None = None) -> DataFrame:
    """The frontier as the events tell it, one row per URL; ``stored_frontier`` reads it in other jobs.

    Each column follows the newest event that sets it, so the order of arrival doesn't matter.
    """
    kind, moment = F.col("kind"), ("ts", "event_id")
    known = deduplicated(stream.filter(kind.isin(ev.KINDS)))
    sets_http = kind.isin("done", "retry") | ((kind == "failed") & F.col("http_status").isNotNull())
    agg = known.groupBy("url").agg(
        F.max(F.when(kind != "discovered", F.struct(*moment, "kind"))).alias("last"),
        F.min(F.when(kind == "discovered", F.col("ts"))).alias("discovered_at"),
        F.max(F.when(kind == "retry", F.struct(*moment, "retry_count", "next_fetch_at"))).alias("retry"),
        F.max(F.when(sets_http, F.struct(*moment, "http_status"))).alias("answer"),
        F.count_if(kind == "claimed").alias("claims"))
    last = F.col("last.kind")
    rows = agg.select(
        "url", F.when(last == "claimed", F.lit("in_progress")).when(last == "done", F.lit("done"))
        .when(last.isin("failed", "robots_denied"), F.lit("failed")).otherwise(F.lit("pending")).alias("status"),
        "discovered_at", F.coalesce("last.ts", "discovered_at").alias("updated_at"),
        F.when(F.col("retry").isNull(), F.col("discovered_at")).otherwise(F.col("retry.next_fetch_at")).alias("next_fetch_at"),
        F.col("answer.http_status").alias("http_status"),
        F.when(F.col("retry").isNull(), F.lit(0)).otherwise(F.col("retry.retry_count")).alias("retry_count"), "claims")
    return upserted_aggregate(spark, rows, ["url"], FRONTIER_TABLE, state=state)


def stored_frontier(spark: SparkSession, state: str) -> DataFrame:
    """The frontier that ``stream_frontier`` keeps in the folder ``state``, as of its last run."""
    return latest_per_key(spark, kept_location(spark, FRONTIER_TABLE, state), ["url"], STREAMED_FRONTIER)
