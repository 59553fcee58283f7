"""Jobs over captured responses: gates, hashes, links, versions, changes, duplicates."""

from __future__ import annotations

from pyspark.sql import functions as F

from trawl.jobs import params
from trawl.operators import chunks, fetch, graph, links, recrawl, revisits, search, traps
from trawl.plans.audit import site_audit as audit_site
from trawl.plans.sitemaps import sitemap_pages
from trawl.session import stored
from trawl.sources import tables


def html_gate(spark, tables_dir):
    """Whether each captured response is HTML, so its body is parsed."""
    r = tables.responses(spark, tables_dir)
    return r.select("resp_id", fetch.html_gate(F.col("content_type")).alias("is_html"))


HTML_GATE_SQL = """
SELECT resp_id,
       coalesce(lower(content_type) LIKE '%text/html%'
                OR lower(content_type) LIKE '%application/xhtml+xml%', false) AS is_html
FROM fetch_responses
"""


def size_gate(spark, tables_dir):
    """HTML responses with the body-size cap applied (declared length first)."""
    return fetch.size_gate(tables.responses(spark, tables_dir))


SIZE_GATE_SQL = """
WITH h AS (
  SELECT * FROM fetch_responses
  WHERE coalesce(lower(content_type) LIKE '%text/html%'
                 OR lower(content_type) LIKE '%application/xhtml+xml%', false)
), g AS (
  SELECT *, coalesce(content_length > 5242880, false) AS declared_over FROM h
), g2 AS (
  SELECT *, NOT declared_over AND coalesce(octet_length(encode(body)) > 5242880, false) AS actual_over
  FROM g
)
SELECT resp_id, status, declared_over, actual_over,
       CASE WHEN declared_over THEN 'Response too large: ' || CAST(content_length AS VARCHAR) || ' bytes'
            WHEN actual_over THEN 'Response body exceeded 5242880 bytes' END AS error,
       CASE WHEN declared_over OR actual_over THEN NULL ELSE body END AS body_kept
FROM g2
"""


def content_hash(spark, tables_dir):
    """SHA-256 of each response's kept body, for change and duplicate detection."""
    return fetch.content_hash(tables.responses(spark, tables_dir))


CONTENT_HASH_SQL = """
WITH k AS (
  SELECT resp_id,
         CASE WHEN coalesce(lower(content_type) LIKE '%text/html%'
                            OR lower(content_type) LIKE '%application/xhtml+xml%', false)
                   AND NOT coalesce(content_length > 5242880, false)
                   AND NOT coalesce(octet_length(encode(body)) > 5242880, false)
                   AND status <> 0
              THEN body END AS kept
  FROM fetch_responses
)
SELECT resp_id, sha256(coalesce(kept, '')) AS content_hash, kept IS NOT NULL AS has_body FROM k
"""


def fetch_errors(spark, tables_dir):
    """Network-level failures as rows with status 0 and a message."""
    return fetch.fetch_errors(tables.responses(spark, tables_dir))


FETCH_ERRORS_SQL = """
SELECT resp_id, url, fetched_at, coalesce(status, 0) AS status, coalesce(error, 'unknown error') AS error
FROM fetch_responses WHERE status = 0 OR error IS NOT NULL
"""


def retryable_responses(spark, tables_dir):
    """Whether each response would be retried, and why."""
    return fetch.retryable_responses(tables.responses(spark, tables_dir))


RETRYABLE_RESPONSES_SQL = """
SELECT resp_id, status,
       coalesce(status = 429 OR status BETWEEN 500 AND 599 OR status = 0, false) AS retryable,
       CASE WHEN status = 429 THEN 'rate_limited' WHEN status BETWEEN 500 AND 599 THEN 'server_error'
            WHEN status = 0 THEN 'network' END AS reason
FROM fetch_responses
"""


def effective_base(spark, tables_dir):
    """The base URL relative links of each HTML page resolve against."""
    return links.effective_base(tables.responses(spark, tables_dir))


def anchor_links(spark, tables_dir):
    """Raw anchor hrefs of each HTML page in document order."""
    return links.anchor_links(tables.responses(spark, tables_dir))


def canonical_links(spark, tables_dir):
    """Raw canonical link hrefs of each HTML page."""
    return links.canonical_links(tables.responses(spark, tables_dir))


def alternate_links(spark, tables_dir):
    """Raw alternate link hrefs of each HTML page."""
    return links.alternate_links(tables.responses(spark, tables_dir))


def distinct_links_per_page(spark, tables_dir):
    """Distinct raw links per page with first position and occurrence count."""
    return links.distinct_links_per_page(tables.responses(spark, tables_dir))


def extract_links(spark, tables_dir):
    """Ordered distinct in-scope normalised links of every captured HTML page."""
    return links.extract_links(tables.responses(spark, tables_dir))


def nofollow_filter(spark, tables_dir):
    """Followable links: no nofollow anchors, no pages whose robots meta says nofollow."""
    return links.nofollow_filter(tables.responses(spark, tables_dir))


def link_graph_edges(spark, tables_dir):
    """The link graph of the newest capture of each URL, written as the edges table."""
    from trawl.session import new_location
    edges = links.link_graph_edges(tables.responses(spark, tables_dir))
    location = new_location(spark, "edges")
    edges.write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def link_graph_changes(spark, tables_dir, cut: str = params.CHANGE_CUT):
    """Links that appeared on or vanished from each page between two crawls."""
    return links.link_graph_changes(tables.responses(spark, tables_dir), cut)


def link_rank(spark, tables_dir):
    """Pages ranked by the links that lead to them, to crawl and refresh important ones first."""
    return graph.link_rank(links.link_graph_edges(tables.responses(spark, tables_dir)))


def latest_snapshots(spark, tables_dir, n: int = params.SNAPSHOTS_KEPT):
    """The newest ``n`` captures of each URL, written as the snapshot table."""
    from trawl.session import new_location
    snap = recrawl.latest_snapshots(tables.responses(spark, tables_dir), n)
    location = new_location(spark, "snapshots")
    snap.write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


LATEST_SNAPSHOTS_SQL = """
SELECT resp_id, url, fetched_at, rank FROM (
  SELECT resp_id, url, fetched_at,
         CAST(row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, resp_id DESC) AS INTEGER) AS rank
  FROM fetch_responses) WHERE rank <= 3
"""


def content_changes(spark, tables_dir, cut: str = params.CHANGE_CUT):
    """Per URL, whether its content is new, changed, unchanged or gone across a cut time."""
    return recrawl.content_changes(tables.responses(spark, tables_dir), cut)


def recrawl_queue(spark, tables_dir, default_days: int = params.RECRAWL_DEFAULT_DAYS):
    """URLs ordered by when a re-crawl is due, from their observed change interval."""
    return recrawl.recrawl_queue(tables.responses(spark, tables_dir), default_days)


def duplicate_content(spark, tables_dir):
    """Groups of URLs whose newest captures have the same body."""
    return recrawl.duplicate_content(tables.responses(spark, tables_dir))


def spa_candidates(spark, tables_dir, min_chars: int = params.SPA_MIN_CHARS):
    """Pages with much text but no anchors, likely rendered by script."""
    return recrawl.spa_candidates(tables.responses(spark, tables_dir), min_chars)


def recrawl_budget(spark, tables_dir, budget: float | None = None):
    """Visits a day for every stored page that keep as many pages as possible up to date."""
    return revisits.share_visits(revisits.change_rates(tables.responses(spark, tables_dir)), budget)


def snapshot_chunks(spark, tables_dir, state: str | None = None):
    """Store every captured body as chunks that versions and pages share; read back what each is made of."""
    return chunks.body_chunks(*chunks.store_bodies(spark, tables.responses(spark, tables_dir), state))


def trap_prefixes(spark, tables_dir, min_children: int = traps.MIN_CHILDREN, max_new: float = traps.MAX_NEW_CONTENT):
    """Site sections that yield ever more URLs but hardly any new content."""
    return traps.trap_prefixes(tables.responses(spark, tables_dir), min_children, max_new)


def page_index(spark, tables_dir):
    """Every word of the crawled pages with the pages that hold it and the weights that rank them.

    The index is written in the order of its words, so that a search reads only its own part.
    """
    return search.write_index(search.page_index(tables.responses(spark, tables_dir)))


def site_audit(spark, tables_dir):
    """Broken and redirected links, orphans, duplicates, and where sitemaps and pages disagree; written as a report."""
    listed = sitemap_pages(spark, tables.sitemap_docs(spark, tables_dir), tables.domain_info(spark, tables_dir))
    return stored(audit_site(tables.responses(spark, tables_dir), tables.frontier(spark, tables_dir), listed), "site_audit")
