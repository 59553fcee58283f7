"""Inputs that sites really send: odd quoting, references, delays, white space, late files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trawl import schemas
from trawl.functions import html
from trawl.jobs import frontier as frontier_jobs
from trawl.jobs import urls as url_jobs
from trawl.operators.ranking import global_rank
from trawl.sources import tables
from trawl.streaming import jobs as streams


@pytest.mark.parametrize("page, links", [
    ('<a title="a > b" href="/x">', ["/x"]),
    ('<a class="x"href="/y">', ["/y"]),
    ('<a title="see href=/fake" href="/real">', ["/real"]),
    ('<a data-href="/no" href=/it>', ["/it"]),
    ('<a href="/q?a=1&#38;amp;b">', ["/q?a=1&amp;b"]),
    ('<a href="/&#00000000065;&amp;lt;">', ["/A&lt;"]),
    ('<a href=/a><a name=b><A HREF=\'/c\'>', ["/a", "/c"]),
])
def test_anchor_hrefs(spark, page, links):
    df = spark.createDataFrame([(page,)], "page string")
    assert df.select(html.anchor_hrefs(F.col("page"))).first()[0] == links


@pytest.fixture
def domains(spark):
    def make(text):
        return spark.createDataFrame([("example.com", text, 1000, True, dt.datetime(2024, 3, 1))], schemas.DOMAIN_INFO)
    return make


def test_ranks_have_no_gaps(spark):
    ranked = global_rank(spark.range(300_000).select((F.xxhash64("id")).alias("v")), [F.col("v")])
    ordered = [r["_grank"] for r in ranked.orderBy("v").select("_grank").collect()]
    assert ordered == list(range(300_000))


def test_snapshot_keeps_every_status(spark, tables_dir):
    before = tables.frontier(spark, tables_dir)
    after = frontier_jobs.read_snapshot(spark, frontier_jobs.write_snapshot(spark, before))
    status = lambda df: {r["id"]: r["status"] for r in df.select("id", "status").collect()}
    assert status(after) == status(before)


def test_stream_reads_folders_and_keeps_late_files(spark, tables_dir, tmp_path):
    events = tables.read_table(spark, tables_dir, "crawl_events")
    cut = events.select(F.expr("percentile(unix_micros(ingested_at), array(0.33, 0.66))")).first()[0]
    at, folder = F.unix_micros("ingested_at"), str(tmp_path / "crawl_events.parquet")
    # the oldest file is delivered last
    for part in (at >= cut[1], (at >= cut[0]) & (at < cut[1]), at < cut[0]):
        events.filter(part).coalesce(1).write.mode("append").parquet(folder)
    found = streams.ingest_events(spark, streams.event_stream(spark, str(tmp_path)), str(tmp_path / "out"), str(tmp_path / "state"))
    assert found.count() == events.select("event_id").distinct().count()
