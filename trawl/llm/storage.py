"""Tables written between the steps of one job, and shared sizing rules."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trawl.session import configure, new_location

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    configure(spark)
    # whole texts cross to Python in batches of bounded bytes, however long single texts are
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def _shuffles_freed(spark: SparkSession):
    """Shuffle files of the statements run inside go as soon as each statement ends."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


#: Parquet looks at the size of a row group after a hundred rows, and Spark reads thousands of rows at once:
#: with rows of many megabytes both hold a whole file, unless each row is looked at.
_LARGE_ROWS = {"parquet.block.size": str(16 << 20), "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1"}


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Cuts the lineage: a lost executor costs later steps nothing but their own tasks, and the
    shuffle files of this step are gone once it is written.  With ``large_rows``, rows of many
    megabytes are written and read few at a time.
    """
    spark = df.sparkSession
    location = new_location(spark, name)
    with _shuffles_freed(spark):
        df.write.options(**(_LARGE_ROWS if large_rows else {})).parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def parts(rows: int, rows_per_part: int) -> int:
    """How many groups keep each near ``rows_per_part`` rows; grows with the data."""
    return 1 + rows // rows_per_part
