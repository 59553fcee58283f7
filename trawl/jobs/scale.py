"""Jobs for spreading the frontier over workers and regions, and approximate dedup."""

from __future__ import annotations

from trawl.jobs import params
from trawl.operators import scale
from trawl.session import new_location
from trawl.sources import tables


def domain_buckets(spark, tables_dir, workers: int = params.WORKERS):
    """Frontier domains with hash bucket, worker range and URL count."""
    return scale.domain_buckets(tables.frontier(spark, tables_dir), workers)


DOMAIN_BUCKETS_SQL = """
SELECT domain, bucket, CAST(floor(bucket * 16 / 256) AS INTEGER) AS worker, urls FROM (
  SELECT lower(domain) AS domain, CAST(('0x' || substr(md5(lower(domain)), 1, 2)) AS INTEGER) AS bucket,
         count(*) AS urls
  FROM url_frontier WHERE domain IS NOT NULL GROUP BY lower(domain))
"""


def region_routing(spark, tables_dir):
    """Route each frontier row to its region; writes the frontier partitioned by region."""
    routed = scale.region_routing(tables.frontier(spark, tables_dir), tables.region_owners(spark, tables_dir))
    location = new_location(spark, "frontier_by_region")
    routed.write.mode("overwrite").partitionBy("region").parquet(location)
    return routed


REGION_ROUTING_SQL = """
SELECT f.id, f.url, f.domain, b.bucket, r.region
FROM url_frontier f
LEFT JOIN (SELECT id, CAST(('0x' || substr(md5(lower(domain)), 1, 2)) AS INTEGER) AS bucket FROM url_frontier) b
  ON b.id = f.id
LEFT JOIN region_owners r ON r.bucket = b.bucket
"""


def partition_depth(spark, tables_dir, workers: int = params.WORKERS):
    """Queue lengths per worker and status, with per-worker totals."""
    return scale.partition_depth(tables.frontier(spark, tables_dir), workers)


def worker_ranges(spark, tables_dir, workers: int = params.WORKERS):
    """A range of domain buckets for each worker, so that the busiest has as little open work as possible."""
    return scale.worker_ranges(tables.frontier(spark, tables_dir), workers)
