"""Link extraction from captured HTML pages.

All per-page work happens inside one row (arrays of links per page), so
extraction is a narrow map over the responses: no shuffle, and the HTML body
never leaves the task that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawl.functions import html, urls
from trawl.operators.fetch import html_gate, latest_capture
from trawl.operators.frontier import ts


def html_pages(responses: DataFrame) -> DataFrame:
    """Captured responses that are HTML (by content type) and have a body."""
    return responses.filter(html_gate(F.col("content_type")) & F.col("body").isNotNull())


def _followable() -> F.Column:
    """Statuses whose pages the crawler follows links of: 2xx, or 4xx except 429."""
    status = F.col("status")
    return status.between(200, 299) | (status.between(400, 499) & (status != 429))


def crawlable_pages(responses: DataFrame) -> DataFrame:
    """HTML pages whose status lets the crawler follow their links."""
    return html_pages(responses).filter(_followable())


def is_crawlable() -> F.Column:
    """Whether a capture is a page as in ``crawlable_pages``; never NULL."""
    return F.coalesce(html_gate(F.col("content_type")) & F.col("body").isNotNull() & _followable(), F.lit(False))


def _clean(pages: DataFrame, *keep: str) -> DataFrame:
    return pages.select(*keep, html.strip_non_markup(F.col("body")).alias("_clean"))


def with_base(df: DataFrame, url: str = "url", out: str = "base") -> DataFrame:
    """Add the effective base of each page (needs ``_clean``): first <base href>, resolved."""
    df = df.withColumn("_base_href", html.first_base_href(F.col("_clean")))
    df = urls.resolve_column(df, "_base_href", url, "_base_parts")
    usable = (F.col("_base_href") != "") & F.col("_base_parts").isNotNull()
    df = df.withColumn(out, F.when(usable, urls.assemble(F.col("_base_parts"))).otherwise(F.col(url)))
    return df.drop("_base_href", "_base_parts")


def effective_base(responses: DataFrame) -> DataFrame:
    """resp_id, base: the URL relative links of each HTML page resolve against."""
    df = with_base(_clean(html_pages(responses), "resp_id", "url"))
    return df.select("resp_id", "base")


def _explode_positions(df: DataFrame, column: str) -> DataFrame:
    return df.select("resp_id", F.posexplode(column).alias("pos", "href")).withColumn(
        "pos", F.col("pos").cast("int"))


def anchor_links(responses: DataFrame) -> DataFrame:
    """resp_id, pos, href of every non-empty <a href>, raw and in document order."""
    df = _clean(html_pages(responses), "resp_id")
    return _explode_positions(df.select("resp_id", html.anchor_hrefs(F.col("_clean")).alias("l")), "l")


def canonical_links(responses: DataFrame) -> DataFrame:
    df = _clean(html_pages(responses), "resp_id")
    return _explode_positions(
        df.select("resp_id", html.link_rel_hrefs(F.col("_clean"), "canonical").alias("l")), "l")


def alternate_links(responses: DataFrame) -> DataFrame:
    df = _clean(html_pages(responses), "resp_id")
    return _explode_positions(
        df.select("resp_id", html.link_rel_hrefs(F.col("_clean"), "alternate").alias("l")), "l")


def _raw_links(clean: F.Column) -> F.Column:
    """Anchors, then canonical, then alternate links, each as (href, rel, follow)."""
    def tagged(arr, rel):
        return F.transform(arr, lambda h: F.struct(h.alias("href"), F.lit(rel).alias("rel"),
                                                   F.lit(True).alias("follow")))
    anchors = F.transform(html.anchor_links(clean), lambda e: F.struct(
        e["href"].alias("href"), F.lit("a").alias("rel"), (~e["nofollow"]).alias("follow")))
    return F.concat(anchors, tagged(html.link_rel_hrefs(clean, "canonical"), "canonical"),
                    tagged(html.link_rel_hrefs(clean, "alternate"), "alternate"))


def distinct_links_per_page(responses: DataFrame) -> DataFrame:
    """resp_id, href, first_pos, occurrences over the page's raw links in order."""
    df = _clean(html_pages(responses), "resp_id")
    df = df.select("resp_id", F.transform(_raw_links(F.col("_clean")), lambda e: e["href"]).alias("l"))
    exploded = _explode_positions(df, "l")
    return (exploded.groupBy("resp_id", "href")
            .agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("occurrences")))


def normalized_page_links(pages: DataFrame, *keep: str) -> DataFrame:
    """Per page: ``_links`` = array of (href, rel, follow, pos, u, in_scope).

    ``u`` is N(href, base) with the page's effective base; ``pos`` is the raw
    link's position among all raw links of the page.
    """
    df = with_base(_clean(pages, "resp_id", "url", *[k for k in keep if k not in ("resp_id", "url")]))
    df = df.withColumn("_raw", _raw_links(F.col("_clean"))).drop("_clean")
    df = df.withColumn("_hrefs", F.transform("_raw", lambda e: e["href"]))
    df = urls.resolve_column(df, "_hrefs", "base", "_parts", over_array=True)
    df = urls.apply_steps(df, "_parts", [fn for _, fn in urls.NORMALISE_STEPS], over_array=True)
    df = df.withColumn("_u", F.transform("_parts", lambda p: F.struct(
        urls.assemble(p).alias("u"), p.alias("p"))))
    df = df.withColumn("_links", F.transform("_raw", lambda e, i: F.struct(
        e["href"].alias("href"), e["rel"].alias("rel"), e["follow"].alias("follow"),
        i.alias("pos"), F.col("_u")[i]["u"].alias("u"),
        urls.in_scope(F.col("_u")[i]["p"], F.col("_u")[i]["u"]).alias("in_scope"))))
    return urls.fence(df.drop("_raw", "_hrefs", "_parts", "_u"), "_links")


def _kept_links() -> F.Column:
    """The distinct in-scope links among ``_links``, in order."""
    return F.array_distinct(F.transform(F.filter("_links", lambda e: e["in_scope"]), lambda e: e["u"]))


def extract_links(responses: DataFrame) -> DataFrame:
    """resp_id, url, link, pos: ordered distinct in-scope normalised links of each page."""
    df = normalized_page_links(crawlable_pages(responses)).select("resp_id", "url", _kept_links().alias("_kept"))
    return (df.select("resp_id", "url", F.posexplode("_kept").alias("pos", "link"))
            .select("resp_id", "url", "link", F.col("pos").cast("int").alias("pos")))


def nofollow_filter(responses: DataFrame) -> DataFrame:
    """resp_id, link, pos, noindex: extract_links without nofollow links and pages."""
    pages = crawlable_pages(responses)
    df = pages.select("resp_id", "url", "body",
                      html.robots_meta_tokens(html.strip_non_markup(F.col("body"))).alias("_meta"))
    df = df.withColumn("nofollow", F.arrays_overlap("_meta", F.array(F.lit("nofollow"), F.lit("none"))))
    df = df.withColumn("noindex", F.arrays_overlap("_meta", F.array(F.lit("noindex"), F.lit("none"))))
    df = df.filter(~F.col("nofollow"))
    df = normalized_page_links(df, "noindex")
    scoped = F.filter("_links", lambda e: e["in_scope"])
    kept = F.array_distinct(F.transform(scoped, lambda e: e["u"]))
    followable = F.array_distinct(F.transform(F.filter(scoped, lambda e: e["follow"]), lambda e: e["u"]))
    df = df.select("resp_id", "noindex", F.array_intersect(kept, followable).alias("_kept"))
    return (df.select("resp_id", "noindex", F.posexplode("_kept").alias("pos", "link"))
            .select("resp_id", "link", F.col("pos").cast("int").alias("pos"), "noindex"))


def _parsed_captures(responses: DataFrame) -> DataFrame:
    """resp_id, url, fetched_at and _links of every capture; _links is NULL where it is no crawlable page."""
    return normalized_page_links(responses.withColumn("body", F.when(is_crawlable(), F.col("body"))), "fetched_at")


def latest_page_links(responses: DataFrame, links: Column) -> DataFrame:
    """url and ``links``, an array made from ``_links``, of each URL whose latest capture is a crawlable page.

    Pages are parsed where they are read, so ranking the captures ships only what ``links`` keeps.
    """
    found = _parsed_captures(responses).select("url", "fetched_at", "resp_id", links.alias("links"))
    return latest_capture(found).filter(F.col("links").isNotNull()).select("url", "links")


def link_versions(responses: DataFrame, cut) -> DataFrame:
    """url, old, new: distinct links of each URL's latest capture before ``cut``, and of its latest one at all.

    A capture that is no crawlable page has no links, nor has a URL without a capture.
    """
    order = F.struct("fetched_at", "resp_id")
    links = F.coalesce(_kept_links(), F.array().cast("array<string>"))
    parsed = _parsed_captures(responses).select("url", "fetched_at", "resp_id", links.alias("links"))
    return parsed.groupBy("url").agg(
        F.coalesce(F.max_by("links", F.when(F.col("fetched_at") < ts(cut), order)), F.array().cast("array<string>")).alias("old"),
        F.max_by("links", order).alias("new"))


def link_graph_edges(responses: DataFrame) -> DataFrame:
    """src_url, dst_url, rel, pos: one edge per distinct normalised in-scope link of each URL's latest capture."""
    kept = F.transform(F.filter("_links", lambda e: e["in_scope"]), lambda e: F.struct(
        e["u"].alias("dst_url"), e["rel"].alias("rel"), e["pos"].cast("int").alias("pos")))
    edges = latest_page_links(responses, kept).select(F.col("url").alias("src_url"), F.inline("links"))
    return edges.groupBy("src_url", "dst_url", "rel").agg(F.min("pos").alias("pos"))


def page_links(responses: DataFrame) -> DataFrame:
    """url, link, pos: extract_links of each URL's latest capture (the crawl's link edges)."""
    links = latest_page_links(responses, _kept_links()).select("url", F.posexplode("links").alias("pos", "link"))
    return links.select("url", "link", F.col("pos").cast("int").alias("pos"))


def link_graph_changes(responses: DataFrame, cut) -> DataFrame:
    """src_url, dst_url, change: links that a page gained ('added') or lost ('removed') across ``cut``.

    The newest page capture before ``cut`` is compared with the newest one from then on; URLs
    without a page on either side are left out.  One aggregation per URL over link lists.
    """
    pages = normalized_page_links(crawlable_pages(responses), "fetched_at").select(
        "url", "fetched_at", "resp_id", _kept_links().alias("links"))
    before = F.col("fetched_at") < ts(cut)
    order = F.struct("fetched_at", "resp_id")
    both = pages.groupBy("url").agg(
        F.max_by(F.when(before, F.col("links")), F.when(before, order)).alias("old"),
        F.max_by(F.when(~before, F.col("links")), F.when(~before, order)).alias("new")).dropna()

    def changed(links, change):
        return F.transform(links, lambda u: F.struct(u.alias("dst_url"), F.lit(change).alias("change")))

    return both.select(F.col("url").alias("src_url"), F.inline(F.concat(
        changed(F.array_except("new", "old"), "added"), changed(F.array_except("old", "new"), "removed"))))
