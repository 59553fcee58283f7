"""Frontier transitions: laws of claim, enqueue, requeue and the statistics fixtures."""

import datetime as dt

from pyspark.sql import functions as F

from trawl import schemas
from trawl.operators import frontier as fr, stats

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def naive(moment):
    """Collected timestamps come back as naive UTC datetimes."""
    return moment.replace(tzinfo=None)


# Frontier rows below are made up for the tests.
def row(id_, url, domain, status, depth=0, next_min=0, updated_min=0, retry=0, http=None, error=None):
    return (id_, url, domain, status, depth, None, t(0), t(updated_min), t(next_min), None, http, None,
            error, retry)


def frontier(spark, rows):
    return spark.createDataFrame(rows, schemas.FRONTIER)


def test_claim_laws(spark):
    rows = [row(i, f"https://d{i % 4}.example.com/{i}", f"d{i % 4}.example.com", "pending", next_min=i)
            for i in range(1, 21)]
    rows.append(row(99, "https://d3.example.com/busy", "d3.example.com", "in_progress"))
    rows.append(row(98, "https://x.example.com/late", "x.example.com", "pending", next_min=600))
    rows.append(row(97, "https://n.example.com/null", None, "pending"))
    f = frontier(spark, rows)
    claimed = fr.claim(f, t(30), batch=5, per_domain=1).collect()
    domains = [r.domain for r in claimed]
    assert len(claimed) <= 5
    assert len(domains) == len(set(domains))
    assert "d3.example.com" not in domains and "x.example.com" not in domains
    assert sorted(r.id for r in claimed) == [1, 2, 4]
    two = fr.claim(f, t(30), batch=None, per_domain=2).collect()
    assert sorted(r.id for r in two) == [1, 2, 4, 5, 6, 8]


def test_mark_claimed_and_requeue_keep_row_count(spark):
    rows = [row(1, "https://a.example.com/1", "a.example.com", "in_progress", updated_min=0),
            row(2, "https://a.example.com/2", "a.example.com", "in_progress", updated_min=26,
                error="x"),
            row(3, "https://b.example.com/3", "b.example.com", "pending")]
    f = frontier(spark, rows)
    r = {x.id: x for x in fr.requeue_stalled(f, t(30), 5).collect()}
    assert r[1].status == "pending" and r[1].requeued and r[1].updated_at == naive(t(0))
    assert r[2].status == "in_progress" and not r[2].requeued and r[2].error == "x"
    assert len(r) == 3
    marked = {x.id: x for x in fr.mark_claimed(f, f.filter("id = 3"), t(30)).collect()}
    assert marked[3].status == "in_progress" and marked[3].updated_at == naive(t(30))
    assert len(marked) == 3


def test_enqueue_dedup_depth_and_ceiling(spark):
    f = frontier(spark, [row(1, "https://example.com/known", "example.com", "failed")])
    cands = spark.createDataFrame([
        (1, "https://example.com/p", "/known", 1, 0),
        (2, "https://example.com/p", "/new#frag", 1, 1),
        (3, "https://example.com/q", "/new", 1, 0),
        (4, "https://example.com/p", "/deep", 11, 2),
        (5, "https://example.com/p", "https://other.org/x", 1, 3),
        (6, "https://example.com/p", "/ten", 10, 4),
    ], "cand_id long, parent_url string, href string, depth int, pos int")
    rows = fr.enqueue(f, cands, t(0), max_depth=10, max_pages=None).collect()
    got = {r.url: r for r in rows}
    assert set(got) == {"https://example.com/new", "https://example.com/ten"}
    assert got["https://example.com/new"].parent_url == "https://example.com/p"
    assert all(r.status == "pending" and r.retry_count == 0 for r in rows)
    ceiling = fr.enqueue(f, cands, t(0), max_depth=10, max_pages=2, slots="pre_dedup").collect()
    assert [r.url for r in ceiling] == []
    strict = fr.enqueue(f, cands, t(0), max_depth=10, max_pages=2, slots="post_dedup").collect()
    assert [r.url for r in strict] == ["https://example.com/new"]


def test_fresh_ids_unused(spark):
    f = frontier(spark, [row(7, "https://example.com/a", "example.com", "done")])
    new = fr.new_rows(spark.createDataFrame([("https://example.com/b", "example.com", 1, None),
                                             ("https://example.com/c", "example.com", 1, None)],
                                            "url string, domain string, depth int, parent_url string"),
                      t(0))
    ids = [r.id for r in fr.fresh_ids(new.drop("id"), f).collect()]
    assert len(set(ids)) == 2 and min(ids) > 7


def test_route_failures(spark):
    f = frontier(spark, [row(1, "https://a.example.com/1", "a.example.com", "in_progress", retry=0),
                         row(2, "https://a.example.com/2", "a.example.com", "in_progress", retry=3,
                             http=500),
                         row(3, "https://a.example.com/3", "a.example.com", "in_progress", retry=1)])
    caps = spark.createDataFrame([("https://a.example.com/1", 429, None),
                                  ("https://a.example.com/2", 0, "timeout"),
                                  ("https://a.example.com/3", 0, None)], "url string, status int, error string")
    r = {x.id: x for x in fr.route_failures(f, caps, t(0)).collect()}
    assert r[1].action == "retry" and r[1].new_retry_count == 1 and r[1].http_status == 429
    assert r[1].next_fetch_at == naive(t(0) + dt.timedelta(seconds=5))
    assert r[2].action == "failed" and r[2].http_status == 500 and r[2].error == "timeout (after 3 retries)"
    assert r[3].action == "retry" and r[3].http_status is None
    assert r[3].next_fetch_at == naive(t(0) + dt.timedelta(seconds=15))


def _stats_frontier(spark, pending, pending_retry, in_progress, done, failed):
    rows, i = [], 0
    for _ in range(pending - pending_retry):
        i += 1
        rows.append(row(i, f"u{i}", "d", "pending"))
    for _ in range(pending_retry):
        i += 1
        rows.append(row(i, f"u{i}", "d", "pending", retry=1, next_min=600))
    for _ in range(in_progress):
        i += 1
        rows.append(row(i, f"u{i}", "d", "in_progress"))
    for _ in range(done):
        i += 1
        rows.append(row(i, f"u{i}", "d", "done", depth=4, http=200))
    for _ in range(failed):
        i += 1
        rows.append(row(i, f"u{i}", "d", "failed", http=None))
    return frontier(spark, rows)


def test_termination_busy_idle_and_retry_phase(spark):
    busy = stats.frontier_exhausted(_stats_frontier(spark, 10, 0, 2, 50, 3)).first()
    idle = stats.frontier_exhausted(_stats_frontier(spark, 0, 0, 0, 50, 3)).first()
    retry = _stats_frontier(spark, 2, 2, 0, 50, 3)
    assert not busy.exhausted and idle.exhausted
    assert not stats.frontier_exhausted(retry).first().exhausted
    s = stats.frontier_stats(retry, t(0)).first()
    assert (s.pending, s.pending_retry, s.done, s.failed, s.max_depth) == (2, 2, 50, 3, 4)
    empty = frontier(spark, [])
    assert stats.frontier_exhausted(empty).first().exhausted
    assert stats.frontier_stats(empty, t(0)).first().max_depth == 0


def test_crawl_summary_text(spark):
    s = stats.crawl_summary(_stats_frontier(spark, 1, 0, 0, 2, 1), t(134 / 60), t(0)).first()
    assert s.duration == "2m 14s" and s.discovered == 4 and s.errors_shown == 1
    s = stats.crawl_summary(_stats_frontier(spark, 1, 0, 0, 2, 1), t(0.5), t(0)).first()
    assert s.duration == "30s"


def test_invalid_rows_and_defaults(spark, odd_dir):
    from trawl.sources import tables
    f = tables.frontier(spark, odd_dir)
    bad = fr.invalid_rows(f)
    assert bad.filter(F.size("reasons") == 0).count() == 0
    filled = fr.with_defaults(f, t(0))
    assert filled.count() == f.count()
    assert filled.filter(F.col("status").isNull() | F.col("retry_count").isNull()).count() == 0
