"""Fetch times, re-crawl visits and worker ranges against plain loops."""

import datetime as dt
import itertools
import math
import random

import pytest

from trawl import schemas
from trawl.jobs import pages, scale as scale_jobs
from trawl.operators import scale
from trawl.sources import tables


def _fresh_share(rate, visits):
    return visits / rate * -math.expm1(-rate / visits) if visits > 0 else 0.0


@pytest.mark.parametrize("budget", [None, 3.0, 5000.0])
def test_no_swap_of_visits_improves_the_split(spark, odd_dir, budget):
    rows = pages.recrawl_budget(spark, odd_dir, budget).collect()
    budget = len(rows) / 7 if budget is None else budget
    assert sum(r.visits for r in rows) == pytest.approx(budget, rel=1e-3)
    counts = {r.url: r for r in pages.recrawl_queue(spark, odd_dir).collect()}
    assert {r.url for r in rows} == set(counts) and all(r.visits >= 0 and r.rate > 0 for r in rows)
    once = [r for r in rows if counts[r.url].captures == 1]
    assert once and all(r.rate == pytest.approx(1 / 7) for r in once)
    rng = random.Random(5)
    total = sum(_fresh_share(r.rate, r.visits) for r in rows)
    for _ in range(3000):
        a, b = rng.sample(rows, 2)
        moved = a.visits * rng.choice([0.01, 0.3, 1])
        gain = (_fresh_share(a.rate, a.visits - moved) + _fresh_share(b.rate, b.visits + moved)
                - _fresh_share(a.rate, a.visits) - _fresh_share(b.rate, b.visits))
        assert gain <= 1e-4 * total


def test_balanced_ranges_have_the_smallest_maximum():
    rng = random.Random(4)
    for _ in range(200):
        loads = [rng.choice([0, 0, 1, 5, rng.randint(0, 40)]) for _ in range(rng.randint(1, 9))]
        n = rng.randint(1, len(loads))
        best = min(max(sum(loads[a:b]) for a, b in itertools.pairwise([0, *cuts, len(loads)]))
                   for cuts in itertools.combinations(range(1, len(loads)), n - 1))
        found = scale.balanced_ranges(loads, n)
        assert len(found) == n and [p for a, b in found for p in range(a, b + 1)] == list(range(len(loads)))
        assert all(a <= b for a, b in found) and max(sum(loads[a:b + 1]) for a, b in found) == best


def test_worker_ranges_cover_all_open_work(spark, odd_dir):
    rows = scale_jobs.worker_ranges(spark, odd_dir, workers=16).collect()
    open_rows = tables.frontier(spark, odd_dir).where("status in ('pending', 'in_progress') and domain is not null").count()
    assert [r.worker for r in rows] == list(range(16)) and sum(r.load for r in rows) == open_rows
    assert rows[0].first_bucket == 0 and rows[-1].last_bucket == 255
    assert all(b.first_bucket == a.last_bucket + 1 for a, b in itertools.pairwise(rows))
    none = spark.createDataFrame([], schemas.FRONTIER)
    assert sum(r.load for r in scale.worker_ranges(none, 256).collect()) == 0
