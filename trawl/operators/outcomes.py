"""Outcome classification of claimed URLs: robots, capture, redirects, status and scope."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl import schemas
from trawl.functions import urls as U
from trawl.operators import fetch, robots
from trawl.operators.frontier import ROBOTS_ERROR, backoff_ms, plus_ms, ts


def classify(claimed: DataFrame, responses: DataFrame, domain_info: DataFrame) -> DataFrame:
    """id, url, outcome, final_url, final_status, fetch_error for claimed rows; first rule wins."""
    allowed = robots.robots_allowed(claimed.select("url", "domain"), domain_info).select(
        F.col("url").alias("_au"), "allowed")
    captured = (responses.select(F.col("url").alias("_cu"))
                .join(claimed.select(F.col("url").alias("_cu")), "_cu", "left_semi").distinct())
    redirects = fetch.follow_redirects(claimed.select("url"), responses).select(
        F.col("url").alias("_ru"), "final_url", "final_status", F.coalesce("error", "size_error").alias("error"))
    df = (claimed.select("id", "url")
          .join(allowed, F.col("url") == F.col("_au"), "left")
          .join(captured, F.col("url") == F.col("_cu"), "left")
          .join(redirects, F.col("url") == F.col("_ru"), "left"))
    status = F.col("final_status")
    outcome = (F.when(F.col("allowed") == F.lit(False), F.lit("robots_rejected"))
               .when(F.col("_cu").isNull(), F.lit("unfetched"))
               .when(F.col("error").isNotNull() | (status == 0), F.lit("fetch_error"))
               .when((status == 429) | status.between(500, 599), F.lit("retryable_status"))
               .when(~U.in_scope_text(F.col("final_url")), F.lit("out_of_scope"))
               .otherwise(F.lit("done")))
    df = df.withColumn("outcome", outcome)
    early = F.col("outcome").isin("robots_rejected", "unfetched")
    return df.select("id", "url", "outcome",
                     F.when(~early, F.col("final_url")).alias("final_url"),
                     F.when(~early, status).cast("int").alias("final_status"),
                     F.when(~early, F.col("error")).alias("fetch_error"))


def transitions(claimed: DataFrame, responses: DataFrame, domain_info: DataFrame, as_of,
                max_retries: int = schemas.MAX_RETRIES) -> DataFrame:
    """Claimed frontier rows as their fetch leaves them, with the ``outcome`` that decided it.

    Failures that may pass (no answer, 429, 5xx) go back to pending with a growing delay until
    ``max_retries`` is reached; every other failure is final.  Values that an outcome does not
    set stay as they were.
    """
    found = classify(claimed, responses, domain_info).select(
        F.col("url").alias("_u"), "outcome", "final_url", "final_status", "fetch_error")
    df = claimed.join(found, F.col("url") == F.col("_u"))
    outcome, tried = F.col("outcome"), F.col("retry_count")
    status = F.coalesce("final_status", F.lit(0))
    answered = F.when(status != 0, status)
    done = outcome == "done"
    refused = outcome.isin("robots_rejected", "out_of_scope")
    retry = ~done & ~refused & fetch.is_retryable(status) & (tried < max_retries)
    message = F.coalesce("fetch_error", F.when(outcome == "unfetched", F.lit(fetch.NOT_CAPTURED)),
                         F.concat(F.lit("HTTP "), status.cast("string")))
    after = F.when(tried > 0, F.concat(F.lit(" (after "), tried.cast("string"), F.lit(" retries)"))).otherwise(F.lit(""))
    changed = {
        "status": F.when(done, F.lit("done")).when(retry, F.lit("pending")).otherwise(F.lit("failed")),
        "http_status": F.when(done, F.col("final_status")).when(refused, F.col("http_status"))
                        .when(retry, answered).otherwise(F.coalesce(answered, "http_status")),
        "error": F.when(done, F.col("error")).when(outcome == "robots_rejected", F.lit(ROBOTS_ERROR))
                  .when(refused, F.concat(F.lit("redirect led out of scope: "), F.col("final_url")))
                  .when(~retry, F.concat(message, after)),
        "retry_count": F.when(retry, tried + 1).otherwise(tried),
        "next_fetch_at": F.when(retry, plus_ms(ts(as_of), backoff_ms(tried))).otherwise(F.col("next_fetch_at")),
        "updated_at": ts(as_of),
        "fetched_at": F.when(retry, F.col("fetched_at")).otherwise(ts(as_of)),
    }
    return df.withColumns(changed).select(*schemas.FRONTIER_COLUMNS, "outcome")
