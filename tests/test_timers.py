"""Streaming jobs with keyed timers: what appears when, over restarts and late files."""

import datetime as dt
import random

import pytest

from trawl import schemas
from trawl.jobs import events as jobs
from trawl.operators import events as ev
from trawl.sources import tables
from trawl.streaming import jobs as streams, timers

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _event(i, minute, kind, url="https://example.com/a", until=None, arrived=None):
    at = START + dt.timedelta(minutes=minute)
    return (i, at, url, "example.com", kind, None, 1, until and START + dt.timedelta(minutes=until), 1,
            START + dt.timedelta(minutes=arrived) if arrived is not None else at)


def _arrive(spark, folder, number, rows):
    spark.createDataFrame(rows, schemas.EVENTS).coalesce(1).write.parquet(f"{folder}/crawl_events_{number}.parquet")


def test_rows_fall_due_by_event_time(spark, tmp_path):
    """Made-up events: a retry and a stalled claim wait, fall due after a restart, and follow late events."""
    source, state = str(tmp_path), str(tmp_path / "state")

    def run():
        stream = streams.event_stream(spark, source)
        retries = timers.stream_retry(spark, stream, state).collect()
        stalled = timers.stream_stalled(spark, stream, 5, state).collect()
        return ({r.event_id: (r.status, r.early_claim) for r in retries}, {r.event_id: r.status for r in stalled})

    _arrive(spark, source, 1, [_event(1, 0, "claimed"), _event(2, 1, "retry", until=30), _event(3, 8, "claimed", "https://example.com/b"),
                               _event(4, 9, "retry", "https://example.com/c")])
    assert run() == ({2: ("waiting", False), 4: ("due", False)}, {3: "waiting"})
    _arrive(spark, source, 2, [_event(5, 20, "discovered"), _event(2, 1, "retry", until=30)])
    assert run() == ({2: ("waiting", False), 4: ("due", False)}, {3: "due"})
    _arrive(spark, source, 3, [_event(6, 40, "claimed", "https://example.com/d")])
    assert run() == ({2: ("due", False), 4: ("due", False)}, {3: "due", 6: "waiting"})
    # late events: a claim before the due time, and the outcome of the stalled claim
    _arrive(spark, source, 4, [_event(7, 10, "claimed"), _event(8, 12, "done", "https://example.com/b")])
    assert run() == ({2: ("due", True), 4: ("due", False)}, {6: "waiting", 7: "due"})


def _replay(rows, expiry):
    last, passed = {}, set()
    for r in sorted({r.event_id: r for r in rows if r.kind == "discovered"}.values(), key=lambda r: (r.ingested_at, r.event_id)):
        if r.url not in last or r.ingested_at - last[r.url] >= expiry:
            last[r.url] = r.ingested_at
            passed.add((r.event_id, r.ingested_at))
    return passed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seen_urls_equal_a_sequential_replay(spark, tables_dir, folder):
    source = tables_dir.replace("sf0.01", folder)
    found = jobs.stream_seen_expiry(spark, source).collect()
    assert {(r.event_id, r.passed_at) for r in found} == _replay(tables.events(spark, source).collect(), dt.timedelta(days=1))


def test_seen_urls_in_several_runs(spark, tables_dir, tmp_path):
    """Files in any order and restarts change nothing."""
    rows = tables.events(spark, tables_dir).collect()
    chosen = [r for r in rows if len(r.url) % 4 == 0]
    parts = [chosen[i::3] for i in range(3)]
    random.Random(3).shuffle(parts)
    for i, part in enumerate(parts):
        _arrive(spark, str(tmp_path), i, part)
        found = jobs.stream_seen_expiry(spark, str(tmp_path), state=str(tmp_path / "state"))
    assert {(r.event_id, r.passed_at) for r in found.collect()} == _replay(chosen, dt.timedelta(days=1))


def test_old_entries_leave_the_store():
    """Behind the horizon only an unexpired entry stays, and what follows is judged as before."""
    day = timers.DAY
    events = [timers.Event(i, "discovered", i * day // 4, "u", "d", None, None) for i in range(41)]
    judge = timers.JudgeSeen(day)
    found = judge(events)
    held = judge.needed(events, found, 5 * day + 1)
    assert len(held) == 21 and held[0].ts == 5 * day
    assert judge(held) == {i: f for i, f in found.items() if i >= held[0].event_id}


def test_politeness_of_busy_domains(spark, tmp_path):
    """Made-up claims and successes seconds apart, in two late and unordered files; one domain has a long delay."""
    rng, rows = random.Random(2), []
    for i in range(600):
        domain = rng.choice(["a.example.com", "b.example.com", "c.example.com"])
        at = START + dt.timedelta(milliseconds=rng.randrange(0, 20_000_000, 500))
        rows.append((i, at, f"https://{domain}/{i % 7}", domain, rng.choice(["claimed", "done", "failed"]), None, 0, None, 1, at))
    info = spark.createDataFrame([("a.example.com", None, 30_000, True, START), ("b.example.com", None, 7_200_000, True, START)], schemas.DOMAIN_INFO)
    for i in range(2):
        _arrive(spark, str(tmp_path), i, [*rows[i::2], *rows[:20]])
        found = timers.stream_politeness(spark, streams.event_stream(spark, str(tmp_path)), info, str(tmp_path / "state"))
    expected = ev.politeness_violations(spark.createDataFrame(rows, schemas.EVENTS), info)
    plain = {tuple(r) for r in expected.collect()}
    assert len(plain) > 60 and {tuple(r) for r in found.select(expected.columns).collect()} == plain
