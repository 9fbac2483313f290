"""Tables that are replaced as a whole while others may be reading them.

A table is a folder of numbered versions.  A new one is written beside the last
and counts once it is complete, so a failed run leaves the table as it was and a
reader never sees half of it.  Older versions stay; remove them as your retention asks.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"version-(\d+)")


def _folder(spark: SparkSession, path: str):
    """Hadoop's file system and path object, so that any storage Spark reads will do."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def exists(spark: SparkSession, path: str) -> bool:
    files, folder = _folder(spark, path)
    return files.exists(folder)


def versions(spark: SparkSession, path: str) -> tuple[int, int]:
    """The newest complete version and the highest number taken, 0 for none."""
    files, folder = _folder(spark, path)
    names = [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []
    taken = sorted((int(m[1]) for m in map(_VERSION.fullmatch, names) if m), reverse=True)
    complete = next((n for n in taken if exists(spark, f"{path}/version-{n:06d}/_SUCCESS")), 0)
    return complete, max(taken, default=0)


def newest(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's newest complete version; None if there is none."""
    path = path.rstrip("/")
    complete, _ = versions(spark, path)
    return spark.read.parquet(f"{path}/version-{complete:06d}") if complete else None


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table's next version and return it read back."""
    spark, path = df.sparkSession, path.rstrip("/")
    _, taken = versions(spark, path)
    target = f"{path}/version-{taken + 1:06d}"
    df.write.parquet(target)
    return spark.read.parquet(target)
