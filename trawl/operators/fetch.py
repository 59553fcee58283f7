"""Processing of captured HTTP responses: gates, hashes, errors and redirect chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawl import schemas
from trawl.functions import urls

HTML_TYPES = ["text/html", "application/xhtml+xml"]


def html_gate(content_type: Column) -> Column:
    """True when the content type names HTML, in any case; NULL type is not HTML."""
    ct = F.lower(content_type)
    return F.coalesce(ct.contains(HTML_TYPES[0]) | ct.contains(HTML_TYPES[1]), F.lit(False))


def is_retryable(status: Column) -> Column:
    """429, 5xx and network failures (status 0) are retried."""
    return F.coalesce((status == 429) | status.between(500, 599) | (status == 0), F.lit(False))


def retry_reason(status: Column) -> Column:
    return (F.when(status == 429, "rate_limited").when(status.between(500, 599), "server_error")
            .when(status == 0, "network"))


def sha256_hex(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``text``; the empty string when NULL."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def latest_capture(responses: DataFrame, key: str = "url") -> DataFrame:
    """Each URL's newest capture: latest fetched_at, ties to the largest resp_id.

    Written as a rank-1 window so Spark applies a map-side group limit before
    the shuffle (only each task's newest row per URL is exchanged).
    """
    from pyspark.sql import Window
    w = Window.partitionBy(key).orderBy(F.col("fetched_at").desc(), F.col("resp_id").desc())
    return (responses.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def size_error(cap: int = schemas.MAX_BODY_BYTES) -> Column:
    """Why an HTML response is too large, by declared length first, then by its body; else NULL."""
    is_html = html_gate(F.col("content_type"))
    return (F.when(is_html & (F.col("content_length") > cap), F.concat(
                F.lit("Response too large: "), F.col("content_length").cast("string"), F.lit(" bytes")))
            .when(is_html & (F.octet_length("body") > cap), F.lit(f"Response body exceeded {cap} bytes")))


def size_gate(responses: DataFrame, cap: int = schemas.MAX_BODY_BYTES) -> DataFrame:
    """resp_id, status, declared_over, actual_over, error, body_kept for HTML responses."""
    df = responses.filter(html_gate(F.col("content_type")))
    declared = F.coalesce(F.col("content_length") > cap, F.lit(False))
    actual = ~declared & F.coalesce(F.octet_length("body") > cap, F.lit(False))
    error = size_error(cap)
    return df.select("resp_id", "status", declared.alias("declared_over"), actual.alias("actual_over"),
                     error.alias("error"),
                     F.when(error.isNull(), F.col("body")).alias("body_kept"))


def kept_body(cap: int = schemas.MAX_BODY_BYTES) -> Column:
    """The body a fetch keeps: HTML, within the cap, and not a network failure."""
    over = (F.coalesce(F.col("content_length") > cap, F.lit(False))
            | F.coalesce(F.octet_length("body") > cap, F.lit(False)))
    ok = html_gate(F.col("content_type")) & ~over & F.coalesce(F.col("status") != 0, F.lit(True))
    return F.when(ok, F.col("body"))


def content_hash(responses: DataFrame, cap: int = schemas.MAX_BODY_BYTES) -> DataFrame:
    """resp_id, content_hash, has_body: SHA-256 of the kept body (empty string without one)."""
    body = kept_body(cap)
    return responses.select("resp_id", sha256_hex(body).alias("content_hash"),
                            body.isNotNull().alias("has_body"))


def fetch_errors(responses: DataFrame) -> DataFrame:
    """Network-level failures as rows with status 0 and a message."""
    df = responses.filter((F.col("status") == 0) | F.col("error").isNotNull())
    return df.select("resp_id", "url", "fetched_at",
                     F.coalesce(F.col("status"), F.lit(0)).alias("status"),
                     F.coalesce(F.col("error"), F.lit("unknown error")).alias("error"))


def retryable_responses(responses: DataFrame) -> DataFrame:
    status = F.col("status")
    return responses.select("resp_id", "status", is_retryable(status).alias("retryable"),
                            retry_reason(status).alias("reason"))


TOO_MANY_REDIRECTS = "Too many redirects (>10) — aborting"
NO_LOCATION = "Redirect with no Location header"
NOT_CAPTURED = "not captured"
INVALID_LOCATION = "invalid redirect location"
LOOP_PREFIX = "Redirect loop detected at "


def resolve_redirects(urls_df: DataFrame, responses: DataFrame,
                      max_hops: int = schemas.MAX_REDIRECTS) -> DataFrame:
    """url, final_url, final_status, chain, hops, error for each distinct URL of ``urls_df``."""
    return follow_redirects(urls_df, responses, max_hops).drop("size_error")


def follow_redirects(urls_df: DataFrame, responses: DataFrame,
                     max_hops: int = schemas.MAX_REDIRECTS) -> DataFrame:
    """``resolve_redirects`` with ``size_error``: why the final capture's body was refused, if it was.

    Each hop is one join of the still-redirecting URLs with the URLs' latest
    captures.  A hop's result is written to the work folder before the next
    one starts, so every hop is a short plan, and the loop stops as soon as no
    URL is still redirecting; later hops only carry the redirecting minority.
    """
    from trawl.session import new_location
    spark = urls_df.sparkSession
    captures = latest_capture(responses.select(                  # bodies stay where they are read
        "url", "fetched_at", "resp_id", "status", "location", "error", size_error().alias("size_error"))).select(
        F.col("url").alias("_cap_url"), F.col("status").alias("_status"),
        F.col("location").alias("_location"), F.col("error").alias("_error"), "size_error")
    ranked = new_location(spark, "redirect_captures")            # ranked once, not again for every hop
    captures.write.parquet(ranked)
    captures = spark.read.schema(captures.schema).parquet(ranked)
    active = urls_df.select("url").distinct().select(
        "url", F.col("url").alias("current"), F.array().cast("array<string>").alias("chain"))
    done_parts = []
    for hop in range(max_hops + 1):
        if hop == max_hops:
            done_parts.append(active.select(
                "url", F.col("current").alias("final_url"), F.lit(0).alias("final_status"),
                "chain", F.lit(TOO_MANY_REDIRECTS).alias("error"), F.lit(None).cast("string").alias("size_error"),
                F.lit(False).alias("_follow")))
            break
        step = _redirect_hop(active, captures)
        location = new_location(spark, "redirect_hop")
        step.write.mode("overwrite").parquet(location)
        step = spark.read.parquet(location)
        done_parts.append(step.filter(~F.col("_follow")))
        active = step.filter(F.col("_follow")).select(
            "url", F.col("final_url").alias("current"), "chain")
        if active.isEmpty():
            break
    out = done_parts[0]
    for part in done_parts[1:]:
        out = out.unionByName(part)
    return out.select("url", "final_url", F.col("final_status").cast("int").alias("final_status"),
                      "chain", F.size("chain").cast("int").alias("hops"), "error", "size_error")


def _redirect_hop(active: DataFrame, captures: DataFrame) -> DataFrame:
    """One redirect step: stopped rows keep their result; following rows carry the next URL
    in ``final_url`` with the current one appended to ``chain``."""
    j = active.join(captures, F.col("current") == F.col("_cap_url"), "left")
    j = (j.withColumn("_loc_parts", urls.parse(urls.trim_link(F.col("_location"))))
         .withColumn("_cur_parts", urls.parse(F.col("current"))))
    j = j.withColumn("_resolved_parts", urls.resolve(F.col("_loc_parts"), F.col("_cur_parts")))
    j = urls.fence(j.withColumn("_resolved", urls.assemble(F.col("_resolved_parts")))
                   .drop("_loc_parts", "_cur_parts", "_resolved_parts"), "_resolved")
    status = F.col("_status")
    is_redirect = status.between(300, 399)
    no_location = F.col("_location").isNull() | (F.col("_location") == "")
    loop = (F.col("_resolved") == F.col("current")) | F.array_contains("chain", F.col("_resolved"))
    outcome = (F.when(F.col("_cap_url").isNull(), F.lit("not_captured"))
               .when(status == 0, F.lit("network"))
               .when(is_redirect & no_location, F.lit("no_location"))
               .when(is_redirect & F.col("_resolved").isNull(), F.lit("invalid"))
               .when(is_redirect & loop, F.lit("loop"))
               .when(is_redirect, F.lit("follow"))
               .otherwise(F.lit("final")))
    j = j.withColumn("_outcome", outcome)
    follow = F.col("_outcome") == "follow"
    error = (F.when(F.col("_outcome") == "not_captured", F.lit(NOT_CAPTURED))
             .when(F.col("_outcome") == "network", F.col("_error"))
             .when(F.col("_outcome") == "no_location", F.lit(NO_LOCATION))
             .when(F.col("_outcome") == "invalid", F.lit(INVALID_LOCATION))
             .when(F.col("_outcome") == "loop", F.concat(F.lit(LOOP_PREFIX), F.col("_resolved"))))
    return j.select(
        "url",
        F.when(follow, F.col("_resolved")).otherwise(F.col("current")).alias("final_url"),
        F.when(F.col("_outcome") == "invalid", F.lit(0)).otherwise(status).alias("final_status"),
        F.when(follow, F.concat("chain", F.array(F.col("current")))).otherwise(F.col("chain")).alias("chain"),
        error.alias("error"), "size_error", follow.alias("_follow"))
