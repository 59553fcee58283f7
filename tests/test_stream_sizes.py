"""Streams over many small files and many keys: the number of micro-batches and of state reads stays small."""

import datetime as dt
import os

import pandas as pd
import pytest

from trawl import schemas
from trawl.jobs import events as jobs
from trawl.streaming import timers

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job, table, rows", [
    (jobs.stream_domain_counts, "domain_counts", 1),
    (jobs.stream_frontier, "streamed_frontier", 12),
    (jobs.stream_progress, "progress", 12),
    (jobs.stream_dedup, "first_discoveries", 12),
    (jobs.ingest_crawl_events, "events", 12),
])
def test_small_files_are_read_together(spark, tmp_path, job, table, rows):
    """Made-up events, one in each of a dozen files."""
    events = [(i, START + dt.timedelta(minutes=i), f"https://example.com/{i}", "example.com", "discovered", None, 0, None, 1, START)
              for i in range(12)]
    spark.createDataFrame(events, schemas.EVENTS).repartition(12, "event_id").write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/crawl_events.parquet")
    assert job(spark, str(tmp_path), state=f"{tmp_path}/state").count() == rows
    offsets = [f for f in os.listdir(f"{tmp_path}/state/{table}_checkpoint/offsets") if f.isdigit()]
    assert len(offsets) <= 2


class _Handle:
    """Stands in for the state store and counts its calls."""

    def __init__(self):
        self.value, self.calls, self.timers = None, 0, []

    def getValueState(self, name, schema):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value

    def registerTimer(self, time):
        self.timers.append(time)

    def getCurrentWatermarkInMs(self):
        return 0


def test_keys_share_state_reads():
    """Made-up retries of a thousand URLs: two batches read and write the state three times in all."""
    processor, handle = timers.TimedRows(timers.judge_retries, ["url", "domain", "retry_count", "retried", "due", "early_claim"], timers.DAY), _Handle()
    processor.init(handle)

    def batch(kind, ts, until):
        rows = [(str(i), i if kind == "retry" else 1000 + i, kind, ts, f"https://example.com/{i}", "example.com", 1, until) for i in range(1000)]
        frame = pd.DataFrame(rows, columns=["key", *timers.Event._fields])
        return pd.concat(list(processor.handleInputRows((0,), iter([frame]), handle)))

    assert set(batch("retry", 1, 9_000)["early_claim"]) == {False}
    late = batch("claimed", 5, None)
    assert len(late) == 1000 and set(late["early_claim"]) == {True} and handle.calls == 3 and min(handle.timers) == 10
