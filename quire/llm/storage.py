"""Intermediate tables in the folder shared by all executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quire.runtime import scratch_path

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read back.

    Like a checkpoint it survives lost executors and cuts the lineage; it is also
    compressed, and its known size lets Spark choose between join strategies.  What was
    shuffled on the way is not read again, so it is removed from the executors' disks at once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
