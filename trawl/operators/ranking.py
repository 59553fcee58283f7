"""Distributed global row numbering.

``row_number()`` over an unpartitioned window pulls every row into one task.
Here the rows are range-partitioned and sorted, each partition is counted, and
the (small, one row per partition) prefix sums are joined back, so numbering
work stays spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trawl.session import new_location

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: list, out: str = "_grank") -> DataFrame:
    """Add ``out`` = 0-based position of each row in ``order`` (ties broken by the order given).

    The sorted rows are written once with their places: sorting twice could cut them differently.
    """
    spark = df.sparkSession
    location = new_location(spark, "ranked")
    placed = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS)))
    placed.write.parquet(location)
    ordered = spark.read.schema(placed.schema).parquet(location)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.sum("_n").over(before).alias("_off"))
    # one row per partition: a size bound that is safe to broadcast
    ranked = ordered.join(F.broadcast(offsets), "_pid", "left")
    return (ranked.withColumn(out, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local"))
            .drop("_pid", "_local", "_off"))
