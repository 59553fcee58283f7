"""Event-stream audits checked against brute-force Python, and streaming equal to batch."""

import datetime as dt

from trawl.operators import events as ev
from trawl.sources import tables
from trawl.streaming import jobs as st, timers


def _distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r.event_id, r)
    return list(seen.values())


def test_politeness_matches_brute_force(spark, odd_dir):
    e = tables.events(spark, odd_dir)
    info = tables.domain_info(spark, odd_dir)
    delays = {r.domain: r.crawl_delay_ms for r in info.collect()}
    rows = _distinct(e.collect())
    expected = set()
    for c in rows:
        if c.kind != "claimed":
            continue
        before = [d.ts for d in rows if d.kind == "done" and d.domain == c.domain and d.ts < c.ts]
        if before:
            last = max(before)
            delay = delays.get(c.domain, 1000)
            if c.ts < last + dt.timedelta(milliseconds=delay):
                expected.add(c.event_id)
    got = {r.event_id for r in ev.politeness_violations(e, info).collect()}
    assert got == expected


def test_stalled_and_retry_match_brute_force(spark, odd_dir):
    e = tables.events(spark, odd_dir)
    rows = _distinct(e.collect())
    by_url = {}
    for r in rows:
        by_url.setdefault(r.url, []).append(r)
    outcome = {"done", "failed", "retry", "robots_denied"}
    stalled = set()
    early = set()
    for r in rows:
        others = by_url[r.url]
        if r.kind == "claimed":
            if not any(o.kind in outcome and r.ts <= o.ts <= r.ts + dt.timedelta(minutes=5) for o in others):
                stalled.add(r.event_id)
        if r.kind == "retry" and r.next_fetch_at is not None:
            if any(o.kind == "claimed" and r.ts < o.ts < r.next_fetch_at for o in others):
                early.add(r.event_id)
    assert {r.event_id for r in ev.stalled_claims(e).collect()} == stalled
    got_early = {r.event_id for r in ev.retry_schedule(e).collect() if r.early_claim}
    assert got_early == early


def _as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_streaming_equals_batch(spark, tables_dir):
    e = tables.events(spark, tables_dir)
    stream = st.event_stream(spark, tables_dir)
    cols = ["window_start", "discovered", "claimed", "done", "total"]
    assert _as_set(st.stream_progress(spark, stream), cols) == _as_set(ev.progress_windows(e), cols)
    cols = ["url", "first_ts", "event_id"]
    assert _as_set(st.stream_dedup(spark, stream), cols) == _as_set(ev.first_discoveries(e), cols)
    cols = ["event_id", "early_claim"]
    assert _as_set(timers.stream_retry(spark, stream), cols) == _as_set(ev.retry_schedule(e), cols)
    cols = ["event_id", "stalled_at"]
    assert _as_set(timers.stream_stalled(spark, stream), cols) == _as_set(ev.stalled_claims(e), cols)
    cols = ["domain", "kind", "events", "last_ts"]
    assert _as_set(st.stream_domain_counts(spark, stream), cols) == _as_set(ev.domain_kind_counts(e), cols)
    info = tables.domain_info(spark, tables_dir)
    cols = ["event_id", "last_done", "gap_ms"]
    assert (_as_set(timers.stream_politeness(spark, stream, info), cols)
            == _as_set(ev.politeness_violations(e, info), cols))
    ingested = st.ingest_events(spark, stream, _fresh(spark, "events"), _fresh(spark, "events_ckpt"))
    assert ingested.count() == e.dropDuplicates(["event_id"]).count()


def _fresh(spark, name):
    from trawl.session import new_location
    return new_location(spark, name)


def test_ingest_survives_restart(spark, tables_dir):
    """Stop after the first file, restart from the checkpoint with a second file: one row per event."""
    import os
    import shutil
    import tempfile

    import pyarrow.parquet as pq

    source = os.path.join(tables_dir, "crawl_events.parquet")
    table = pq.read_table(source)
    half = table.num_rows // 2
    incoming = tempfile.mkdtemp(prefix="run-")
    staged = tempfile.mkdtemp(prefix="run-")
    pq.write_table(table.slice(0, half + 50), os.path.join(incoming, "crawl_events-0.parquet"))
    pq.write_table(table.slice(half), os.path.join(staged, "crawl_events-1.parquet"))
    sink, checkpoint = _fresh(spark, "events"), _fresh(spark, "events_ckpt")
    first = st.ingest_events(spark, st.event_stream(spark, incoming), sink, checkpoint).count()
    shutil.copy(os.path.join(staged, "crawl_events-1.parquet"), incoming)
    final = st.ingest_events(spark, st.event_stream(spark, incoming), sink, checkpoint)
    expected = tables.events(spark, tables_dir).dropDuplicates(["event_id"]).count()
    assert first < expected
    assert final.count() == expected
    assert final.select("event_id").distinct().count() == expected
