"""What a crawl round makes of its claims, and the frontier that follows the event stream."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq

from trawl import schemas
from trawl.jobs import events as jobs
from trawl.operators.outcomes import transitions
from trawl.plans import crawl
from trawl.streaming.jobs import stored_frontier

NOW = dt.datetime(2024, 3, 16, tzinfo=dt.timezone.utc)
SITE = "https://www.example.com"


def test_transitions_of_claimed_urls(spark):
    # Frontier rows, captures and robots rules made up for the test.
    tries = {"/ok": 2, "/private/x": 1, "/missing": 0, "/missing-again": 3, "/busy": 1, "/big": 0, "/out": 0, "/gone": 0}
    claimed = spark.createDataFrame(
        [(i, SITE + path, "www.example.com", "pending", 1, None, NOW, NOW, NOW, None, None, None, None, n)
         for i, (path, n) in enumerate(tries.items())], schemas.FRONTIER)

    def capture(i, url, status, location=None, length=10):
        return (i, url, NOW, status, location, "text/html", length, "<p>", None)

    captures = spark.createDataFrame([
        capture(1, SITE + "/ok", 200), capture(2, SITE + "/private/x", 200), capture(3, SITE + "/busy", 503),
        capture(4, SITE + "/big", 200, length=6_000_000), capture(5, SITE + "/out", 301, "https://elsewhere.org/x"),
        capture(6, "https://elsewhere.org/x", 200), capture(7, SITE + "/gone", 404)], schemas.RESPONSES)
    rules = spark.createDataFrame(
        [("www.example.com", "User-agent: *\nDisallow: /private", 1000, True, NOW)], schemas.DOMAIN_INFO)
    rows = transitions(claimed, captures, rules, NOW).collect()
    got = {r.url[len(SITE):]: (r.outcome, r.status, r.http_status, r.error, r.retry_count) for r in rows}
    assert got == {
        "/ok": ("done", "done", 200, None, 2),
        "/private/x": ("robots_rejected", "failed", None, "disallowed by robots.txt", 1),
        "/missing": ("unfetched", "pending", None, None, 1),
        "/missing-again": ("unfetched", "failed", None, "not captured (after 3 retries)", 3),
        "/busy": ("retryable_status", "pending", 503, None, 2),
        "/big": ("fetch_error", "failed", 200, "Response too large: 6000000 bytes", 0),
        "/out": ("out_of_scope", "failed", None, "redirect led out of scope: https://elsewhere.org/x", 0),
        "/gone": ("done", "done", 404, None, 0),
    }
    due = {r.url[len(SITE):]: r.next_fetch_at.timestamp() - NOW.timestamp() for r in rows}
    assert due == {path: {"/missing": 5, "/busy": 15}.get(path, 0) for path in tries}


def _replayed(events):
    """The frontier by applying each distinct event in order of its time."""
    state = defaultdict(lambda: {"status": "pending", "discovered_at": None, "last": None, "retry": None,
                                 "http_status": None, "claims": 0})
    status = {"claimed": "in_progress", "done": "done", "failed": "failed", "robots_denied": "failed", "retry": "pending"}
    for e in sorted({e["event_id"]: e for e in events}.values(), key=lambda e: (e["ts"], e["event_id"])):
        row, kind = state[e["url"]], e["kind"]
        if kind == "discovered":
            row["discovered_at"] = row["discovered_at"] or e["ts"]
            continue
        row["status"], row["last"] = status[kind], e["ts"]
        row["claims"] += kind == "claimed"
        if kind == "retry":
            row["retry"] = (e["retry_count"], e["next_fetch_at"])
        if kind in ("done", "retry") or kind == "failed" and e["http_status"] is not None:
            row["http_status"] = e["http_status"]
    return {url: (r["status"], r["discovered_at"], r["last"] or r["discovered_at"], *(r["retry"] or (0, r["discovered_at"])),
                  r["http_status"], r["claims"]) for url, r in state.items()}


def test_streamed_frontier_survives_restarts_and_late_files(spark, tables_dir, tmp_path):
    table = pq.read_table(os.path.join(tables_dir, "crawl_events.parquet"))
    half, folder, state = table.num_rows // 2, tmp_path / "crawl_events.parquet", str(tmp_path / "state")
    folder.mkdir()
    pq.write_table(table.slice(half), folder / "part-1.parquet")
    jobs.stream_frontier(spark, str(tmp_path), state=state)
    pq.write_table(table.slice(0, half + 50), folder / "part-0.parquet")      # older events later, some of them twice
    jobs.stream_frontier(spark, str(tmp_path), state=state)

    def seconds(t):
        return None if t is None else t.timestamp()

    got = {r.url: (r.status, seconds(r.discovered_at), seconds(r.updated_at), r.retry_count, seconds(r.next_fetch_at),
                   r.http_status, r.claims) for r in stored_frontier(spark, state).collect()}
    expected = {url: (s, seconds(d), seconds(u), n, seconds(due), http, claims)
                for url, (s, d, u, n, due, http, claims) in _replayed(table.to_pylist()).items()}
    assert got == expected


def test_a_round_checks_robots_once(spark):
    """What follows from the outcomes starts from their stored rows, not from the robots rules again."""
    # A claim, its capture and robots rules made up for the test.
    claimed = spark.createDataFrame([(1, SITE + "/busy", "www.example.com", "pending", 1, None, NOW, NOW, NOW, None, None, None, None, 0)],
                                    schemas.FRONTIER)
    captures = spark.createDataFrame([(1, SITE + "/busy", NOW, 503, None, "text/html", 10, "<p>", None)], schemas.RESPONSES)
    rules = spark.createDataFrame([("www.example.com", "User-agent: *\nDisallow: /private", 1000, True, NOW)], schemas.DOMAIN_INFO)
    after = crawl.round_outcomes(claimed, captures, rules, NOW)
    row = after.first()
    assert (row["_status"], row["_http"], row["_retry"]) == ("pending", 503, 1)
    assert "robots_txt" not in after._jdf.queryExecution().analyzed().toString()
