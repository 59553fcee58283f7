"""Share a fixed number of re-crawl visits so that as many stored pages as possible are up to date.

A page that changes ``rate`` times a day and is visited ``v`` times a day is up to date for the share
v / rate * (1 - exp(-rate / v)) of the time.  In the best split one more visit gains the same on every
visited page.  This common gain is found by bisection over a histogram of the rates, whose size
does not depend on the number of pages; each page's visits then follow from its own rate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.operators.recrawl import _span_seconds, change_counts
from trawl.session import stored

DEFAULT_RATE = 1 / 7
_STEP = 1e-3      # width of a histogram bin in the logarithm of the rate
_STEPS = 60       # halvings: beyond the precision of a double


def change_rates(responses: DataFrame) -> DataFrame:
    """url, rate: expected changes a day, corrected for changes that no capture has seen."""
    n, c = F.col("captures") - 1, F.col("changes")
    days = _span_seconds() / 86_400
    rate = -F.log((n - c + 0.5) / (n + 1)) * n / days
    return change_counts(responses).select("url", F.when(days > 0, rate).otherwise(F.lit(DEFAULT_RATE)).alias("rate"))


def visits_at(gain: float, rate: np.ndarray) -> np.ndarray:
    """Visits a day at which one more visit gains ``gain``; none where even the first gains less."""
    wanted = gain * rate
    low, high = np.full(len(rate), np.log(1e-7)), np.full(len(rate), np.log(700.0))
    for _ in range(_STEPS):                      # x = rate / visits solves 1 - exp(-x) (1 + x) = gain * rate
        middle = (low + high) / 2
        x = np.exp(middle)
        more = -np.expm1(-x) - x * np.exp(-x) < wanted
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    return np.where(wanted < 1, rate / np.exp(low), 0.0)


def common_gain(rate: np.ndarray, pages: np.ndarray, budget: float) -> float:
    """The gain at which ``pages`` pages of each ``rate`` use up ``budget``."""
    low, high = np.log(1e-18), np.log(1 / rate.min())
    for _ in range(_STEPS):
        middle = (low + high) / 2
        if (visits_at(np.exp(middle), rate) * pages).sum() > budget:
            low = middle
        else:
            high = middle
    return float(np.exp((low + high) / 2))


def share_visits(rates: DataFrame, budget: float | None = None) -> DataFrame:
    """url, rate, visits: the split of ``budget`` visits a day with the most pages up to date.

    Rates must be above 0.  Without a budget every page has one visit in seven days on average.
    """
    rates = stored(rates, "change_rates")
    bins = (rates.groupBy(F.round(F.log("rate") / _STEP).alias("bin")).agg(F.count(F.lit(1)).alias("pages"), F.avg("rate").alias("rate"))
            .toPandas())     # one row for each bin: some ten thousand at most, whatever the number of pages
    pages = int(bins["pages"].sum())
    budget = pages / 7 if budget is None else budget
    if not pages or budget <= 0:
        return rates.withColumn("visits", F.lit(0.0))
    gain = common_gain(bins["rate"].to_numpy(), bins["pages"].to_numpy(), budget)

    @F.arrow_udf("double")
    def visits(rate: pa.Array) -> pa.Array:
        return pa.array(visits_at(gain, rate.to_numpy()))

    shared = stored(rates.withColumn("visits", visits("rate")), "visits")
    total = shared.agg(F.sum("visits")).first()[0]
    return shared.withColumn("visits", F.col("visits") * (budget / total) if total else F.lit(budget / pages))
