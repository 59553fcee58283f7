"""Ingestion of captured responses into a validated response table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl import schemas
from trawl.functions import urls as U
from trawl.operators.fetch import html_gate, sha256_hex, size_error


def validate_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantined): a row is bad when its url is not an absolute http(s) URL or its
    status is neither 0 nor within 100..599."""
    p = U.parse(F.col("url"))
    url_ok = (F.lower(p["scheme"]).isin("http", "https") & p["has_auth"]
              & (F.coalesce(p["host"], F.lit("")) != ""))
    status_ok = (F.col("status") == 0) | F.col("status").between(100, 599)
    ok = F.coalesce(url_ok & status_ok, F.lit(False))
    df = responses.withColumn("_ok", ok)
    return df.filter("_ok").drop("_ok"), df.filter(~F.col("_ok")).drop("_ok")


def response_table(good: DataFrame, cap: int = schemas.MAX_BODY_BYTES) -> DataFrame:
    """resp_id, url, fetched_at, status, is_html, oversize, body, content_hash, error."""
    is_html = html_gate(F.col("content_type"))
    declared = F.coalesce(F.col("content_length") > cap, F.lit(False))
    actual = F.coalesce(F.octet_length("body") > cap, F.lit(False))
    oversize = is_html & (declared | actual)
    body = F.when(is_html & ~oversize & (F.col("status") != 0), F.col("body"))
    error = F.coalesce(F.col("error"), size_error(cap))
    return good.select("resp_id", "url", "fetched_at", "status", is_html.alias("is_html"),
                       oversize.alias("oversize"), body.alias("body"), sha256_hex(body).alias("content_hash"),
                       error.alias("error"))
