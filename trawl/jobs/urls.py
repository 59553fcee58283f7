"""Jobs over link_candidates: each URL normalisation step, N, host and scope tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl import schemas
from trawl.functions import urls as U
from trawl.operators.frontier import normalized_candidates
from trawl.sources import tables


def _step_result(spark: SparkSession, tables_dir: str, steps) -> DataFrame:
    c = tables.candidates(spark, tables_dir).select("cand_id", "href", "parent_url")
    df = U.resolve_column(c, "href", "parent_url", "_p")
    df = U.apply_steps(df, "_p", steps)
    return df.select("cand_id", U.assemble(F.col("_p")).alias("result"))


def url_resolve(spark, tables_dir):
    """Each raw link resolved against the page it was found on (RFC 3986)."""
    return _step_result(spark, tables_dir, [])


def url_scheme_filter(spark, tables_dir):
    """Resolved links kept only when http or https."""
    return _step_result(spark, tables_dir, [U.scheme_filter])


def url_strip_fragment(spark, tables_dir):
    """Resolved links without their fragment."""
    return _step_result(spark, tables_dir, [U.strip_fragment])


def url_lower_host(spark, tables_dir):
    """Resolved links with scheme and host lower-cased."""
    return _step_result(spark, tables_dir, [U.lower_host])


def url_default_port(spark, tables_dir):
    """Resolved links without a default port (80 for http, 443 for https)."""
    return _step_result(spark, tables_dir, [U.default_port])


TRACKING_CHAIN = [U.strip_fragment, U.strip_tracking]


def url_strip_tracking(spark, tables_dir):
    """Links without tracking query parameters (names compared in lower case)."""
    return _step_result(spark, tables_dir, TRACKING_CHAIN)


def url_sort_query(spark, tables_dir):
    """Links with query parameters sorted by decoded name, stable among equal names."""
    return _step_result(spark, tables_dir, TRACKING_CHAIN + [U.sort_query])


def url_form_query(spark, tables_dir):
    """Links with the query re-serialised in form encoding."""
    return _step_result(spark, tables_dir, TRACKING_CHAIN + [U.sort_query, U.form_query])


def url_trailing_slash(spark, tables_dir):
    """Links with one trailing slash removed unless the path is the root."""
    return _step_result(spark, tables_dir,
                        TRACKING_CHAIN + [U.sort_query, U.form_query, U.trailing_slash])


def url_reencode_path(spark, tables_dir):
    """Links with the path decoded and re-encoded canonically."""
    return _step_result(spark, tables_dir, TRACKING_CHAIN + [U.sort_query, U.form_query,
                                                            U.trailing_slash, U.reencode_path])


def _normalized(spark, tables_dir) -> DataFrame:
    c = tables.candidates(spark, tables_dir).select("cand_id", "href", "parent_url")
    return U.normalize_column(c, "href", "parent_url", "url", keep_parts=True)


def url_normalize(spark, tables_dir):
    """N(href, parent_url): the canonical URL of every raw link."""
    return _normalized(spark, tables_dir).select("cand_id", F.col("url").alias("result"))


def url_domain(spark, tables_dir):
    """Host of each normalised link, as the frontier stores it."""
    df = _normalized(spark, tables_dir)
    return df.select("cand_id", U.url_host(F.col("url_parts")).alias("domain"))


def in_scope_urls(spark, tables_dir):
    """Normalised links with the crawl's scope decision."""
    c = tables.candidates(spark, tables_dir).select("cand_id", "href", "parent_url")
    return normalized_candidates(c).select("cand_id", "url", "in_scope")


def scope_host(spark, tables_dir):
    """Whether each normalised link's host is the scope host or a subdomain."""
    df = _normalized(spark, tables_dir)
    ok = F.col("url").isNotNull() & U.host_in_scope(F.coalesce(F.col("url_parts.host"), F.lit("")))
    return df.select("cand_id", F.coalesce(ok, F.lit(False)).alias("ok"))


def scope_length(spark, tables_dir):
    """Whether each normalised link is at most 2,048 characters."""
    df = _normalized(spark, tables_dir)
    ok = F.coalesce(F.length("url") <= U.MAX_URL_LENGTH, F.lit(False))
    return df.select("cand_id", ok.alias("ok"))


def trap_depth(spark, tables_dir):
    """Path segment count of each normalised link and the depth-trap decision."""
    df = _normalized(spark, tables_dir)
    segments = F.when(F.col("url").isNotNull(), F.size(U.path_segments(F.col("url_parts.path"))))
    return df.select("cand_id", segments.cast("int").alias("segments"),
                     F.coalesce(segments <= U.MAX_PATH_SEGMENTS, F.lit(False)).alias("ok"))


def trap_repeat(spark, tables_dir):
    """Largest repeat of one path segment and the repeat-trap decision."""
    df = _normalized(spark, tables_dir)
    repeat = F.when(F.col("url").isNotNull(), U.max_segment_repeat(F.col("url_parts.path")))
    return df.select("cand_id", repeat.cast("int").alias("max_repeat"),
                     F.coalesce(repeat <= U.MAX_SEGMENT_REPEATS, F.lit(False)).alias("ok"))


def depth_filter(spark, tables_dir, max_depth: int = schemas.MAX_DEPTH):
    """Candidate links within the depth limit."""
    c = tables.candidates(spark, tables_dir)
    return c.filter(F.col("depth") <= max_depth).select("cand_id", "depth")


DEPTH_FILTER_SQL = """
SELECT cand_id, depth FROM link_candidates WHERE depth <= 10
"""
