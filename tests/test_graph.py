"""Link ranks, clusters of tied URLs and link changes against plain definitions on small graphs."""

import datetime as dt
import random

import numpy as np
import pytest

from trawl import schemas
from trawl.operators import graph, links
from trawl.plans import crawl
from trawl.session import stored

CUT = dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc)


def _exact_ranks(nodes, pairs):
    """The one solution of the rank equations, by solving them as a linear system."""
    place = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {u: sum(1 for a, _ in pairs if a == u) for u in nodes}
    m = np.zeros((n, n))
    for u, v in pairs:
        m[place[v], place[u]] += 1 / out[u]
    for u in nodes:
        if not out[u]:
            m[:, place[u]] = 1 / n
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))))


def _graphs():
    rng = random.Random(4)
    star = [(f"leaf{i}", "hub") for i in range(12)] + [("hub", f"leaf{i}") for i in range(12)]
    chain = [(f"c{i}", f"c{i + 1}") for i in range(6)]
    mixed = [(f"p{rng.randrange(40)}", f"p{int(rng.random() ** 3 * 40)}") for _ in range(160)]
    return {"star": star, "chain": chain, "mixed": mixed}


@pytest.mark.parametrize("name", ["star", "chain", "mixed"])
def test_link_rank_solves_the_equations(spark, name):
    edges = _graphs()[name]
    rows = [(a, b, "a") for a, b in edges] + [(edges[0][0], edges[0][0], "a"), (edges[0][0], "only-canonical", "canonical")]
    got = {r.url: r for r in graph.link_rank(spark.createDataFrame(rows, "src_url string, dst_url string, rel string")).collect()}
    nodes = sorted({x for a, b, _ in rows for x in (a, b)})
    pairs = {(a, b) for a, b, rel in rows if rel == "a" and a != b}
    exact = _exact_ranks(nodes, pairs)
    assert set(got) == set(nodes)
    for url, row in got.items():
        assert row["rank"] == pytest.approx(exact[url], rel=1e-3)
        assert row.in_links == sum(1 for _, v in pairs if v == url)
    assert sum(r["rank"] for r in got.values()) == pytest.approx(1)


def test_link_rank_without_links(spark):
    none = spark.createDataFrame([], "src_url string, dst_url string, rel string")
    assert graph.link_rank(none).count() == 0


def test_clusters_join_chains_and_leave_single_urls(spark):
    chain = [(f"u{i:02}", f"u{i + 1:02}") for i in range(30)]
    random.Random(1).shuffle(chain)
    ties = chain + chain[:3] + [("x", "x"), ("b", "a"), ("c", "b")]
    got = {r.url: (r.page, r.members) for r in graph.clusters(spark.createDataFrame(ties, "a string, b string")).collect()}
    assert got == {f"u{i:02}": ("u00", 31) for i in range(31)} | {u: ("a", 3) for u in "abc"}


def test_link_changes_compare_the_newest_pages_of_each_crawl(spark):
    # Captures made up for the test: two crawls of a few pages.
    site = "https://example.com"

    def page(resp_id, path, day, *hrefs, status=200):
        body = "".join(f'<a href="{h}">x</a>' for h in hrefs)
        return (resp_id, site + path, CUT + dt.timedelta(days=day), status, None, "text/html", None, body, None)

    rows = [page(1, "/a", -3, "/old"), page(2, "/a", -1, "/same", "/gone"), page(3, "/a", 0, "/new", "/same"),
            page(4, "/a", 2, status=503),                       # an error removes no link
            page(5, "/emptied", -1, "/x"), page(6, "/emptied", 1),
            page(7, "/once", 1, "/y"), page(8, "/equal", -1, "/z"), page(9, "/equal", 1, "/z")]
    got = links.link_graph_changes(spark.createDataFrame(rows, schemas.RESPONSES), CUT).collect()
    assert sorted((r.src_url, r.dst_url, r.change) for r in got) == [
        (f"{site}/a", f"{site}/gone", "removed"), (f"{site}/a", f"{site}/new", "added"),
        (f"{site}/emptied", f"{site}/x", "removed")]


def test_numbers_ascend_with_urls(spark):
    edges = spark.createDataFrame([("/b", "/a", 1), ("/b", "/é", 2), ("/é", "/B", 3)], "src string, dst string, pos int")
    nodes, links = graph.numbered(edges, spark.createDataFrame([("/seed",), ("/a",)], "url string"))
    ids = {r.url: r.id for r in nodes.collect()}
    assert sorted(ids, key=ids.get) == ["/B", "/a", "/b", "/seed", "/é"] and len(set(ids.values())) == 5
    assert {(r.src, r.dst, r.pos) for r in links.collect()} == {(ids[r.src], ids[r.dst], r.pos) for r in edges.collect()}


def test_steps_over_links_ship_numbers(spark, monkeypatch):
    """Every step of a walk over the links reads numbers; URLs come back once at the end."""
    written = []

    def noted(df, name):
        written.append((name, set(df.dtypes)))
        return stored(df, name)

    monkeypatch.setattr(graph, "stored", noted)
    monkeypatch.setattr(crawl, "stored", noted)
    edges = spark.createDataFrame([("/a", "/b", "a"), ("/b", "/a", "a"), ("/b", "/c", "a")], "src_url string, dst_url string, rel string")
    assert graph.link_rank(edges).count() == 3
    links = edges.selectExpr("src_url src", "dst_url dst", "0 pos")
    depths = crawl.link_depths(spark.createDataFrame([("/a",)], "url string"), links)
    assert {tuple(r) for r in depths.collect()} == {("/a", 0, None), ("/b", 1, "/a"), ("/c", 2, "/b")}
    steps = [columns for name, columns in written if name in ("link_ranks", "link_rank_links", "bfs_level")]
    assert len(steps) > 5 and all(kind != "string" for columns in steps for _, kind in columns)
