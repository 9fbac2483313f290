"""Database tables over JDBC, and the same calls for tables kept as Parquet folders.

Connection details (URL, user, password) are arguments and never logged.
A ``location`` starting with ``jdbc:`` is a database; anything else is a
Parquet folder, so jobs run unchanged against either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sinks.versions import exists


def is_jdbc(location: str) -> bool:
    return location.startswith("jdbc:")


def read_table(
    spark: SparkSession, location: str, table: str | None = None, properties: dict | None = None
) -> DataFrame:
    """Every row of a table, all columns unchanged."""
    if is_jdbc(location):
        return spark.read.jdbc(location, table, properties=dict(properties or {}))
    return spark.read.parquet(location)


def read_table_range(
    spark: SparkSession,
    location: str,
    column: str,
    lower: int,
    upper: int,
    slices: int = 10,
    table: str | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Rows with ``lower <= column <= upper`` read in ``slices`` parallel, non-overlapping slices.

    JDBC partition bounds only shape the slices, they do not filter, so the
    range is also applied as a predicate (pushed to the database or to the
    Parquet scan).
    """
    in_range = F.col(column).between(lower, upper)
    if is_jdbc(location):
        df = spark.read.jdbc(
            location,
            table,
            column=column,
            lowerBound=lower,
            upperBound=upper + 1,
            numPartitions=slices,
            properties=dict(properties or {}),
        )
        return df.where(in_range)
    return spark.read.parquet(location).where(in_range).repartitionByRange(slices, column)


def append_rows(
    df: DataFrame,
    location: str,
    table: str | None = None,
    properties: dict | None = None,
    batch_size: int = 1000,
) -> DataFrame:
    """Append rows and return them as the table now holds them.

    Over JDBC, batches go in one transaction per partition; values are bound as parameters,
    never spliced into SQL.  Parquet gets new files.  A failed write raises.
    """
    spark = df.sparkSession
    if is_jdbc(location):
        props = {"batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED", **(properties or {})}
        df.write.jdbc(location, table, mode="append", properties=props)
        return read_table(spark, location, table, properties).select(*df.columns).intersectAll(df)
    before = set(spark.read.parquet(location).inputFiles()) if exists(spark, location) else set()
    df.write.mode("append").parquet(location)
    added = [file for file in spark.read.parquet(location).inputFiles() if file not in before]
    return spark.read.schema(df.schema).parquet(*added)


def replace_rows(df: DataFrame, location: str, table: str | None = None, properties: dict | None = None) -> None:
    """Empty the table, then insert ``df`` (TRUNCATE keeps the table definition over JDBC)."""
    if is_jdbc(location):
        props = {"truncate": "true", **(properties or {})}
        df.write.jdbc(location, table, mode="overwrite", properties=props)
    else:
        df.write.mode("overwrite").parquet(location)
