"""Depth repair, the search index and the site report against plain versions of each."""

import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F
from trawl.jobs import pages
from trawl.plans import depths
from trawl.sources import tables

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
SITE = "https://www.example.com"


def _walk(roots, links, limit):
    found, level = {}, set(roots)
    for depth in range(limit + 1):
        found |= {u: depth for u in level}
        level = {d for s, d in links if s in level} - set(found)
    return found


def test_depths_are_repaired_after_links_change(spark):
    rng = random.Random(4)
    for size, n_links, changed, limit in ((30, 45, 12, 10), (40, 44, 3, 4), (12, 14, 14, 3)):
        pick = lambda n: {(f"u{rng.randrange(size)}", f"u{rng.randrange(size)}") for _ in range(n)}
        old = pick(n_links) | {(f"u{i}", f"u{i + 1}") for i in range(8)}
        new = (old - set(rng.sample(sorted(old), changed))) | pick(changed // 3)
        before, after = _walk(["u0"], old, limit), _walk(["u0"], new, limit)
        frame = lambda links: spark.createDataFrame(sorted(links), "src string, dst string")
        rows = depths.depth_changes(spark.createDataFrame(list(before.items()), "url string, depth int"),
                                    frame(old - new), frame(new - old), frame(new), limit).collect()
        assert {r.url: (r.old_depth, r.new_depth) for r in rows} == {
            u: (before.get(u), after.get(u)) for u in before.keys() | after.keys() if before.get(u) != after.get(u)}
        assert len(rows) == len({r.url for r in rows})


def _capture(i, path, body, status=200, hours=0, location=None):
    return (i, SITE + path, NOON + dt.timedelta(hours=hours), status, location, "text/html", None, body, None)


def test_site_audit_agrees_with_single_reports(spark, tables_dir):
    found = defaultdict(set)
    for r in pages.site_audit(spark, tables_dir).collect():
        assert (r.url, r.other) not in found[r.issue]
        found[r.issue].add((r.url, r.other))
    copies = {(u, r.keeper) for r in pages.duplicate_content(spark, tables_dir).collect() for u in r.urls if u != r.keeper}
    assert found["duplicate"] and found["duplicate"] <= copies
    latest = tables.responses(spark, tables_dir).groupBy("url").agg(F.max_by("status", F.struct("fetched_at", "resp_id")).alias("s"))
    status = {r.url: r.s for r in latest.collect()}
    assert all(300 <= status[other] <= 399 for _, other in found["redirected_link"])
    assert all(200 <= status[url] <= 299 for issue in ("orphan", "not_in_sitemap", "broken_link") for url, _ in found[issue])
