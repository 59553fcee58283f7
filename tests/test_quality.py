"""Validation, data-quality checks and partitioning helpers against plain Python."""

import datetime as dt
import hashlib
from collections import Counter, defaultdict


from trawl import schemas
from trawl.operators import frontier as fr, scale
from trawl.plans.ingest import response_table, validate_responses
from trawl.sources import tables

NOW = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def test_response_validation_and_errors(spark):
    # Captured responses made up for the test.
    rows = [
        (1, "https://example.com/a", NOW, 200, None, "text/html", 10, "<p>", None),
        (2, "not a url", NOW, 200, None, "text/html", 10, "<p>", None),
        (3, "ftp://example.com/", NOW, 200, None, "text/html", 10, "<p>", None),
        (4, "https://example.com/b", NOW, 700, None, "text/html", 10, "<p>", None),
        (5, "HTTP://Example.com/c", NOW, 0, None, None, None, None, "timeout"),
        (6, "https://example.com/d", NOW, 200, None, "TEXT/HTML", 6_000_000, "<p>", None),
        (7, "https://example.com/e", NOW, 200, None, "application/pdf", 6_000_000, None, None),
        (8, "https://example.com/f", NOW, 404, None, "text/html", None, "x" * 10, None),
    ]
    good, bad = validate_responses(spark.createDataFrame(rows, schemas.RESPONSES))
    assert sorted(r.resp_id for r in bad.collect()) == [2, 3, 4]
    got = {r.resp_id: r for r in response_table(good).collect()}
    assert got[5].error == "timeout" and got[5].body is None
    assert got[6].oversize and got[6].body is None and got[6].error == "Response too large: 6000000 bytes"
    assert not got[7].oversize and not got[7].is_html
    assert got[8].body == "x" * 10
    assert got[8].content_hash == hashlib.sha256(b"x" * 10).hexdigest()
    assert got[1].content_hash == hashlib.sha256(b"<p>").hexdigest()


def test_domain_buckets_match_python_md5(spark, odd_dir):
    f = tables.frontier(spark, odd_dir)
    got = {r.domain: (r.bucket, r.worker, r.urls) for r in scale.domain_buckets(f, 16).collect()}
    counts = Counter(r.domain.lower() for r in f.select("domain").collect() if r.domain is not None)
    for domain, n in counts.items():
        bucket = int(hashlib.md5(domain.encode()).hexdigest()[:2], 16)
        assert got[domain] == (bucket, bucket * 16 // 256, n)


def test_partition_depth_totals(spark, odd_dir):
    f = tables.frontier(spark, odd_dir)
    rows = scale.partition_depth(f, 16).collect()
    totals = {r.worker: r.rows for r in rows if r.is_total}
    parts = defaultdict(int)
    for r in rows:
        if not r.is_total:
            parts[r.worker] += r.rows
    assert totals == dict(parts)
    assert sum(totals.values()) == f.count()


def test_duplicate_urls_match_python(spark, odd_dir):
    f = tables.frontier(spark, odd_dir)
    by_url = defaultdict(list)
    for r in f.select("id", "url", "status").collect():
        by_url[r.url].append(r)
    expected = {u: (len(rs), sorted(r.id for r in rs), sorted({r.status for r in rs if r.status is not None}))
                for u, rs in by_url.items() if len(rs) > 1}
    got = {r.url: (r.copies, list(r.ids), list(r.statuses)) for r in fr.duplicate_urls(f).collect()}
    assert got == expected


def test_invalid_rows_match_python(spark, odd_dir):
    f = tables.frontier(spark, odd_dir)
    expected = {}
    for r in f.collect():
        reasons = [] if r.status in schemas.STATUSES else ["bad_status"]
        reasons += ["null_" + c for c in schemas.FRONTIER_REQUIRED if r[c] is None]
        if reasons:
            expected[r.id] = sorted(set(reasons))
    got = {r.id: list(r.reasons) for r in fr.invalid_rows(f).collect()}
    assert got == expected
