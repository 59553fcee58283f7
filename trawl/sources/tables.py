"""Readers for the crawl tables, always with their fixed schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trawl import schemas
from trawl.session import configure


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one crawl table as parquet under its declared schema."""
    configure(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Read one crawl table as a stream: each parquet file is new input.

    The table is a file, a folder of part files, or several of either (``<name>_2.parquet``).
    A micro-batch takes files up to ``max_bytes_per_trigger``, so that many small files are read together."""
    configure(spark)
    return (spark.readStream.schema(schemas.TABLES[name])
            .option("maxBytesPerTrigger", max_bytes_per_trigger)
            .parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet"))


def frontier(spark, tables_dir):
    return read_table(spark, tables_dir, "url_frontier")


def responses(spark, tables_dir):
    return read_table(spark, tables_dir, "fetch_responses")


def all_captures(spark, tables_dir):
    """Page captures and the captures of redirect chains together."""
    return responses(spark, tables_dir).unionByName(read_table(spark, tables_dir, "redirect_captures"))


def events(spark, tables_dir):
    return read_table(spark, tables_dir, "crawl_events")


def candidates(spark, tables_dir):
    return read_table(spark, tables_dir, "link_candidates")


def domain_info(spark, tables_dir):
    return read_table(spark, tables_dir, "domain_info")


def robots_captures(spark, tables_dir):
    return read_table(spark, tables_dir, "robots_captures")


def sitemap_docs(spark, tables_dir):
    return read_table(spark, tables_dir, "sitemap_docs")


def seeds(spark, tables_dir):
    return read_table(spark, tables_dir, "seed_urls")


def region_owners(spark, tables_dir):
    return read_table(spark, tables_dir, "region_owners")


def node_domain_info(spark, tables_dir):
    return read_table(spark, tables_dir, "node_domain_info")


def round_snapshots(spark, tables_dir):
    return read_table(spark, tables_dir, "round_snapshots")
