"""Prepare a training corpus from the table ``documents``, stage by stage.

Each stage takes the documents that the one before has kept and returns documents of the same
columns; the last adds their shards.  ``run`` applies all stages to one folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trawl.llm import decontamination, mixing, near_copies, quality, sharding
from trawl.llm.storage import read_documents, stored

SHARDS = 8


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, compared with references of this very corpus."""
    judged = quality.judge(docs, quality.references(docs), out="_quality")
    return judged.where("_quality.kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = decontamination.find_benchmark(docs, read_documents(spark, sf_dir, "benchmark"), out="_hits")
    return found.where("_hits.n_hit = 0").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight takes them."""
    return mixing.mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard, and their shard once there is one more."""
    return sharding.assign(docs, "doc_id", SHARDS)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
