"""Named jobs without reference SQL, checked against brute-force Python on the given tables."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from trawl.jobs import events, frontier, pages
from trawl.operators import fetch
from trawl.sources import tables


def test_seen_filter_has_no_false_negatives(spark, tables_dir):
    rows = frontier.approx_seen_filter(spark, tables_dir).collect()
    assert all(r.maybe_seen for r in rows if r.exact_seen)
    unseen = [r for r in rows if not r.exact_seen]
    assert sum(r.maybe_seen for r in unseen) <= 0.01 * max(len(unseen), 1) + 1


def test_sketch_counts_within_bounds(spark, tables_dir):
    e = tables.events(spark, tables_dir).filter(F.col("kind") == "discovered")
    exact = {r.domain: r.n for r in e.groupBy("domain").agg(F.countDistinct("url").alias("n")).collect()}
    got = {r.domain: r.approx_urls for r in events.approx_domain_url_counts(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for domain, n in exact.items():
        if n <= 100:
            assert got[domain] == n
        assert abs(got[domain] - n) <= 0.10 * n


def test_crawl_init_is_idempotent(spark, tables_dir):
    from trawl.plans import crawl as plan
    from trawl.jobs import params
    f = tables.frontier(spark, tables_dir)
    inserted, location = plan.init_frontier(spark, tables.seeds(spark, tables_dir), f, params.AS_OF)
    urls = [r.url for r in inserted.collect()]
    assert len(urls) == len(set(urls))
    again, _ = plan.init_frontier(spark, tables.seeds(spark, tables_dir), plan.read_snapshot(spark, location),
                                  params.AS_OF)
    assert again.count() == 0


def _kept_hash(r, cap=5_242_880):
    html = r.content_type is not None and ("text/html" in r.content_type.lower()
                                           or "application/xhtml+xml" in r.content_type.lower())
    body = r.body
    over = (r.content_length or 0) > cap or (body is not None and len(body.encode()) > cap)
    kept = body if html and not over and r.status != 0 else None
    return hashlib.sha256((kept or "").encode()).hexdigest(), kept is not None


def test_content_changes_and_duplicates_match_python(spark, tables_dir):
    import datetime as dt
    from trawl.jobs import params
    rows = tables.responses(spark, tables_dir).collect()
    cut = dt.datetime.fromisoformat(params.CHANGE_CUT)
    prev, curr, latest = {}, {}, {}
    for r in rows:
        key = (r.fetched_at, r.resp_id)
        side = prev if r.fetched_at < cut else curr
        if r.url not in side or key > side[r.url][0]:
            side[r.url] = (key, _kept_hash(r)[0])
        if r.url not in latest or key > latest[r.url][0]:
            latest[r.url] = (key, _kept_hash(r))
    got = {r.url: (r.prev_hash, r.curr_hash, r.change) for r in pages.content_changes(spark, tables_dir).collect()}
    for url in set(prev) | set(curr):
        p, c = prev.get(url, (None, None))[1], curr.get(url, (None, None))[1]
        change = "new" if p is None else "gone" if c is None else "unchanged" if p == c else "changed"
        assert got[url] == (p, c, change)
    groups = defaultdict(list)
    for url, (_, (h, has_body)) in latest.items():
        if h != hashlib.sha256(b"").hexdigest():
            groups[h].append(url)
    expected = {h: sorted(u) for h, u in groups.items() if len(u) >= 2}
    dup = {r.content_hash: list(r.urls) for r in pages.duplicate_content(spark, tables_dir).collect()}
    assert dup == expected


def test_size_gate_and_hash_agree(spark, odd_dir):
    r = tables.responses(spark, odd_dir)
    gate = {x.resp_id: x for x in fetch.size_gate(r).collect()}
    hashes = {x.resp_id: x for x in fetch.content_hash(r).collect()}
    for rid, g in gate.items():
        if g.body_kept is not None and g.status != 0:
            assert hashes[rid].has_body
