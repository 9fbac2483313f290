"""Consecutive row numbers over a total order, computed in parallel.

An unpartitioned ``row_number()`` window funnels every row through one
task.  Instead the rows are range-partitioned and sorted on the order key,
frozen to reliable storage so both passes see the same partitions, and each
partition's rows are numbered from the count of all rows in earlier
partitions.  Only one row per partition reaches the offset computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.runtime import freeze


def index_by_order(
    df: DataFrame,
    order: list[Column | str],
    id_col: str,
    start: int = 0,
) -> DataFrame:
    """``df`` with ``id_col``: the 0-based (or ``start``-based) rank of each row in ``order``.

    The order must be total (unique keys) for the numbering to be
    deterministic.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    ordered = freeze(ordered)
    parts = ordered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # One row per partition: a bounded side, broadcast without a further check.
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(
            id_col,
            (F.col("_offset") + F.col("_seq") - F.col("_first") + F.lit(start)).cast("bigint"),
        )
        .drop("_part", "_seq", "_first", "_offset")
    )
