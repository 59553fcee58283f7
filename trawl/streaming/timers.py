"""Keyed state with event-time timers over the crawl event stream.

A *judge* turns the events of one key into the rows they stand for, each with the time at which it
becomes due.  The history of a key holds its events and the rows already written.  A row is written as
``waiting`` when it is first known, as ``due`` once event time has reached its time, and as
``withdrawn`` if a late event shows that it never was one.  The newest version of each row counts,
so late, repeated and reordered events give the same table as one pass over all of them.

Event time follows the newest event (the watermark), which drives the timers.  Rows themselves carry
no watermark value, so none is dropped for being late.  A key is forgotten ``keep_days`` after its
newest time; that is how late an event can come and still change what was written.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from trawl import schemas
from trawl.operators import events as ev
from trawl.session import kept_location
from trawl.streaming import jobs

KEEP_DAYS = 30
DAY = 86_400_000_000   # microseconds, like all times below
BUCKETS = 4096         # a task holds the histories of one bucket at a time


class Event(NamedTuple):
    event_id: int
    kind: str
    ts: int
    url: str | None
    domain: str | None
    number: int | None     # retry count, or crawl delay in milliseconds
    until: int | None      # due time of a retry


class Found(NamedTuple):
    due: int | None        # None: due at once
    values: tuple


Judge = Callable[[list[Event]], dict[int, Found]]


def _micros(value) -> int | None:
    return None if pd.isna(value) else int(value)


@dataclass
class TimedRows(StatefulProcessor):
    """Applies a judge to the events of each key and writes every change of its rows.

    Many keys share a bucket, whose histories are read and written together: one call to the state
    store for each of millions of keys would take longer than all judging.  A history holds a key's events,
    its written rows, the time of its next timer and its newest time.
    """

    judge: Judge
    columns: list[str]
    keep: int
    #: Which events still matter for a time from which on new ones can come; all of them without one.
    needed: Callable[[list[Event], dict[int, Found], int], list[Event]] | None = None

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("histories", "histories string")

    def handleInputRows(self, key, rows, timerValues):
        arrived: dict[str, dict[int, Event]] = {}
        for frame in rows:
            for name, i, kind, ts, url, domain, number, until in frame[["key", *Event._fields]].itertuples(index=False, name=None):
                arrived.setdefault(name, {})[int(i)] = Event(int(i), kind, int(ts), url, domain, _micros(number), _micros(until))
        return self._changes(arrived, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        return self._changes({}, timerValues)

    def close(self) -> None:
        pass

    def _changes(self, arrived: dict[str, dict[int, Event]], timers):
        now = max(timers.getCurrentWatermarkInMs(), 0) * 1000
        histories = json.loads(self.state.get()[0]) if self.state.exists() else {}
        due = [name for name, (_, _, timer, _) in histories.items() if timer is not None and timer <= now]
        changed = []
        for name in {**arrived, **dict.fromkeys(due)}:
            events, written, *_ = histories.get(name, ([], []))
            events = {e[0]: Event(*e) for e in events} | arrived.get(name, {})
            rows, histories[name] = self._judged(events, {w[0]: w[1:] for w in written}, now)
            changed += rows
        histories = {name: h for name, h in histories.items() if h[3] >= now - self.keep}
        if histories:
            self.state.update((json.dumps(histories),))
            waiting = [h[2] for h in histories.values() if h[2] is not None]
            # whole milliseconds, rounded up: a timer never fires before the row is due
            for time in {min(waiting, default=None), max(h[3] for h in histories.values()) + self.keep} - {None}:
                self.handle.registerTimer(-(-time // 1000) + 1)
        else:
            self.state.clear()
        if changed:
            yield pd.DataFrame(changed, columns=["event_id", "status", *self.columns]).astype(object)

    def _judged(self, events: dict[int, Event], written: dict[int, list], now: int) -> tuple[list[list], list]:
        """The changed rows of one key, and its new history."""
        held = list(events.values())
        found = self.judge(held)
        versions = {i: ["due" if f.due is None or f.due <= now else "waiting", *f.values] for i, f in found.items()}
        versions |= {i: ["withdrawn", *w[1:]] for i, w in written.items() if i not in found}
        changed = [[i, *v] for i, v in versions.items() if written.get(i) != v]
        newest = max([e.ts for e in held] + [f.due for f in found.values() if f.due is not None])
        timer = min((f.due for f in found.values() if f.due is not None and f.due > now), default=None)
        if self.needed is not None:
            held = self.needed(held, found, now - self.keep)
            versions = {e.event_id: versions[e.event_id] for e in held if e.event_id in versions}
        return changed, [held, [[i, *v] for i, v in versions.items()], timer, newest]


def _clocked(stream: DataFrame, kinds: list[str], time: str = "time") -> DataFrame:
    """The events of ``kinds``, with a watermark that follows ``time`` of all events.

    Each event is doubled: a tick moves the watermark, and the event itself has no clock and is never late.
    """
    ticks = F.explode(F.array(F.lit(None).cast("timestamp"), F.col(time))).alias("clock")
    doubled = stream.select("*", ticks).withWatermark("clock", "0 seconds")
    return doubled.withColumn("kind", F.when(F.col("clock").isNull(), F.col("kind"))).where(F.col("kind").isin(*kinds))


def timed_rows(spark: SparkSession, stream: DataFrame, kinds: list[str], keys: list[str], processor: TimedRows, schema: str,
               name: str, state: str | None = None) -> DataFrame:
    """Run ``processor`` over the ``kinds`` of ``stream`` (fields of ``Event``, ``time``, ``keys``); the newest version of each row.

    ``schema`` lists the judge's columns; times are microseconds.  With the same folder ``state`` the
    next run goes on from the stored timers.
    """
    output = T.StructType().add("event_id", T.LongType()).add("status", T.StringType())
    output = T.StructType(output.fields + T._parse_datatype_string(schema).fields)
    folder, checkpoint = kept_location(spark, name, state), kept_location(spark, name + "_checkpoint", state)
    spark.createDataFrame([], output).write.mode("ignore").parquet(f"{folder}/epoch=-1")   # a stream may be empty
    keyed = _clocked(stream, kinds).withColumn("key", F.to_json(F.struct(*keys)))
    buckets = keyed.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(BUCKETS)))
    rows = buckets.groupBy("bucket").transformWithStateInPandas(processor, output, "update", "eventTime")
    jobs._run(rows.writeStream.outputMode("update").foreachBatch(jobs._epoch_writer(folder)), checkpoint)
    return jobs.latest_per_key(spark, folder, ["event_id"], output).where(F.col("status") != "withdrawn")


def _events(stream: DataFrame, number: str = "retry_count", time: str = "ts") -> DataFrame:
    return stream.select("event_id", "kind", F.unix_micros(time).alias("ts"), "url", "domain", F.col(number).cast("long").alias("number"),
                         F.unix_micros("next_fetch_at").alias("until"), F.col(time).alias("time"))


def _time(name: str, out: str) -> F.Column:
    return F.timestamp_micros(name).alias(out)


# ---------------------------------------------------------------- retries

def judge_retries(events: list[Event]) -> dict[int, Found]:
    """Every retry, due at its next fetch time; ``early`` if a claim came after it and before that."""
    claims = sorted(e.ts for e in events if e.kind == "claimed")

    def early(e: Event) -> bool:
        following = bisect_right(claims, e.ts)
        return e.until is not None and following < len(claims) and claims[following] < e.until
    return {e.event_id: Found(e.until, (e.url, e.domain, e.number, e.ts, e.until, early(e))) for e in events if e.kind == "retry"}


def stream_retry(spark: SparkSession, stream: DataFrame, state: str | None = None, keep_days: int = KEEP_DAYS) -> DataFrame:
    """All retries with ``status``: waiting, or due once event time has reached ``due_at``."""
    processor = TimedRows(judge_retries, ["url", "domain", "retry_count", "retried", "due", "early_claim"], keep_days * DAY)
    rows = timed_rows(spark, _events(stream), ["retry", "claimed"], ["url"], processor,
                      "url string, domain string, retry_count int, retried long, due long, early_claim boolean",
                      "retry_schedule", state)
    return rows.select("event_id", "url", "domain", "retry_count", _time("retried", "retried_at"), _time("due", "due_at"),
                       "early_claim", "status")


# ---------------------------------------------------------------- stalled claims

@dataclass
class JudgeStalled:
    """Claims without an outcome within ``timeout``, due when it ends."""

    timeout: int

    def __call__(self, events: list[Event]) -> dict[int, Found]:
        outcomes = sorted(e.ts for e in events if e.kind != "claimed")

        def answered(e: Event) -> bool:
            following = bisect_left(outcomes, e.ts)
            return following < len(outcomes) and outcomes[following] <= e.ts + self.timeout
        return {e.event_id: Found(e.ts + self.timeout, (e.url, e.domain, e.ts, e.ts + self.timeout)) for e in events
                if e.kind == "claimed" and not answered(e)}


def stream_stalled(spark: SparkSession, stream: DataFrame, timeout_minutes: int = schemas.STALLED_MINUTES,
                   state: str | None = None, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Claims without an outcome, with ``status``: waiting, or due once event time has passed their timeout."""
    processor = TimedRows(JudgeStalled(timeout_minutes * 60_000_000), ["url", "domain", "claimed", "stalled"], keep_days * DAY)
    rows = timed_rows(spark, _events(stream), ["claimed", *ev.OUTCOME_KINDS], ["url"], processor,
                      "url string, domain string, claimed long, stalled long", "stalled", state)
    return rows.select("event_id", "url", "domain", _time("claimed", "claimed_at"), _time("stalled", "stalled_at"), "status")


# ---------------------------------------------------------------- politeness

def judge_politeness(events: list[Event]) -> dict[int, Found]:
    """Claims that came before the latest earlier success plus the domain's delay."""
    found, last = {}, None
    for e in sorted(events, key=lambda e: (e.ts, e.kind == "done")):   # a success at the same time is not earlier
        if e.kind == "done":
            last = e.ts
        elif last is not None and e.ts < last + e.number * 1000:
            found[e.event_id] = Found(None, (e.domain, e.url, e.ts, last, (e.ts - last) // 1000, e.number))
    return found


def stream_politeness(spark: SparkSession, stream: DataFrame, domain_info: DataFrame, state: str | None = None,
                      keep_days: int = KEEP_DAYS, default_delay_ms: int = schemas.DEFAULT_CRAWL_DELAY_MS) -> DataFrame:
    """Claims that broke their domain's crawl delay.

    A domain's time is cut into slices at least as long as its delay.  Only a success within the delay
    can matter to a claim, so each success goes to its own slice and the next, and a busy domain is
    spread over as many keys as it has slices.
    """
    delays = domain_info.select("domain", F.col("crawl_delay_ms").alias("known"))
    timed = stream.join(delays, "domain", "left").withColumn("delay", F.coalesce("known", F.lit(default_delay_ms)))
    width = F.greatest(F.lit(3_600_000), F.col("number")) * 1000
    place = F.floor(F.col("ts") / width)
    sliced = _events(timed, "delay").select("*", F.explode(
        F.when(F.col("kind") == "done", F.array(place, place + 1)).otherwise(F.array(place))).alias("slice"))
    processor = TimedRows(judge_politeness, ["domain", "url", "claimed", "last", "gap_ms", "delay_ms"], keep_days * DAY)
    rows = timed_rows(spark, sliced, ["claimed", "done"], ["domain", "slice"], processor,
                      "domain string, url string, claimed long, last long, gap_ms long, delay_ms int", "politeness", state)
    return rows.select("event_id", "domain", "url", _time("claimed", "ts"), _time("last", "last_done"), "gap_ms", "delay_ms")


# ---------------------------------------------------------------- seen URLs

@dataclass
class JudgeSeen:
    """Discoveries that pass: the first of a URL, and the first after each entry has expired."""

    expiry: int

    def __call__(self, events: list[Event]) -> dict[int, Found]:
        found, last = {}, None
        for e in sorted(events, key=lambda e: (e.ts, e.event_id)):
            if last is None or e.ts >= last + self.expiry:
                found[e.event_id] = Found(None, (e.url, e.domain, e.ts))
                last = e.ts
        return found

    def needed(self, events: list[Event], found: dict[int, Found], horizon: int) -> list[Event]:
        """Behind the horizon only an entry that has not expired there: it decides about what follows."""
        return [e for e in events if e.ts >= horizon or (e.event_id in found and e.ts > horizon - self.expiry)]


def stream_seen(spark: SparkSession, stream: DataFrame, expiry_seconds: int = 86_400, state: str | None = None,
                keep_days: int = KEEP_DAYS) -> DataFrame:
    """event_id, url, domain, passed_at: discoveries that go on to the queue, in order of arrival."""
    judge = JudgeSeen(expiry_seconds * 1_000_000)
    processor = TimedRows(judge, ["url", "domain", "passed"], keep_days * DAY, judge.needed)
    rows = timed_rows(spark, _events(stream, time="ingested_at"), ["discovered"], ["url"], processor,
                      "url string, domain string, passed long", "seen_urls", state)
    return rows.select("event_id", "url", "domain", _time("passed", "passed_at"))
