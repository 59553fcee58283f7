"""Streams continue from the caller's folder, and event audits treat ties as stated."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from trawl import schemas
from trawl.jobs import events as jobs
from trawl.operators import events as ev, links, recrawl
from trawl.sources import tables


@pytest.mark.parametrize("job, batch", [(jobs.stream_dedup, ev.first_discoveries), (jobs.stream_retry, ev.retry_schedule)])
def test_stream_continues_with_the_same_state(spark, tables_dir, tmp_path, job, batch):
    table = pq.read_table(os.path.join(tables_dir, "crawl_events.parquet"))
    half, folder, state = table.num_rows // 2, tmp_path / "crawl_events.parquet", str(tmp_path / "state")
    folder.mkdir()
    pq.write_table(table.slice(half), folder / "part-1.parquet")
    first = job(spark, str(tmp_path), state=state).count()
    pq.write_table(table.slice(0, half), folder / "part-0.parquet")
    again = job(spark, str(tmp_path), state=state)
    expected = batch(tables.events(spark, tables_dir))
    assert 0 < first < expected.count()
    assert sorted(map(str, again.select(expected.columns).collect())) == sorted(map(str, expected.collect()))


def _events(spark, rows):
    at = lambda minute: dt.datetime(2024, 3, 1, 0, minute)
    names = [f.name for f in schemas.EVENTS.fields]
    filled = [{"event_id": i, "url": "u", "domain": "d", "kind": kind, "ts": at(minute), "retry_count": 0,
               "next_fetch_at": None if due is None else at(due)} for i, (kind, minute, due) in enumerate(rows)]
    kinds = {f.name: f.dataType.simpleString() for f in schemas.EVENTS.fields}
    return spark.createDataFrame([tuple(str(r[n]) if kinds[n] == "string" and r.get(n) is not None else r.get(n) for n in names)
                                  for r in filled], ", ".join(f"{n} {kinds[n]}" for n in names))


def test_ties_in_event_audits(spark):
    # made-up events of one URL
    e = _events(spark, [("claimed", 0, None), ("retry", 0, 10), ("claimed", 5, None), ("retry", 20, 25), ("claimed", 20, None),
                        ("done", 59, None)])
    assert [(r["retried_at"].minute, r["early_claim"]) for r in ev.retry_schedule(e).orderBy("retried_at").collect()] == [(0, True), (20, False)]
    assert {r["claimed_at"].minute for r in ev.stalled_claims(e, 10).collect()} == {5}


def test_ranking_moves_no_bodies(spark, tables_dir):
    responses = tables.responses(spark, tables_dir)
    for df in (recrawl.duplicate_content(responses), recrawl.spa_candidates(responses)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        above = plan[:plan.rindex("Generate")]
        assert "Window" in above and "body#" not in above


def test_ranking_first_gives_the_same_pages(spark, tables_dir):
    from pyspark.sql import functions as F

    from trawl.operators.fetch import kept_body, latest_capture, sha256_hex
    responses = tables.responses(spark, tables_dir)
    latest = latest_capture(responses)
    plain = latest.select("url", sha256_hex(kept_body()).alias("h")).where(F.col("h") != recrawl.EMPTY_SHA256)
    shared = {r["h"]: r["n"] for r in plain.groupBy("h").agg(F.count("url").alias("n")).where("n > 1").collect()}
    assert {r["content_hash"]: r["copies"] for r in recrawl.duplicate_content(responses).collect()} == shared
    newest = {r["resp_id"]: r["n"] for r in latest.select("resp_id", F.length(recrawl.kept_body_no_status()).alias("n")).collect()}
    anchored = {r["resp_id"] for r in links.anchor_links(responses).select("resp_id").distinct().collect()}
    assert {r["resp_id"]: r["body_chars"] for r in recrawl.spa_candidates(responses, 200).collect()} == {
        i: n for i, n in newest.items() if n is not None and n >= 200 and i not in anchored}
