"""Session-level helpers shared by the operators.

* where durable intermediate data goes (the cluster's checkpoint folder),
* bounded-size checks before a side is broadcast or collected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table, as text, that the library broadcasts: label tables, vocabularies, block offsets.
BROADCAST_MAX_BYTES = 64 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The library never invents a machine-local folder: on a cluster every
    executor must see the same storage, so the session has to name it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for this run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/quire-{purpose}-{uuid.uuid4().hex}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable storage and cut its lineage.

    Used where two passes must see the same partitioning (offsets computed
    in one pass and applied in another).  Reliable checkpoints survive the
    loss of an executor; local checkpoints would not.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fits(df: DataFrame, max_bytes: int) -> bool:
    """True when the rows of ``df``, written as text, take at most ``max_bytes``; they are measured in parallel."""
    size = F.octet_length(F.to_json(F.struct("*")))
    return (df.agg(F.sum(size)).first()[0] or 0) <= max_bytes


def small_side(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` when its size is within the bound, else leave it to a shuffle join."""
    return F.broadcast(df) if fits(df, max_bytes) else df


def join_to_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread_by: str) -> DataFrame:
    """``rows`` joined with the one row of ``groups`` for their ``key``, however many share it.

    ``size`` tells how many rows a group has.  Groups with more than a thousandth of all rows
    (so a thousand at most, which are broadcast) are split by a hash of ``spread_by``.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    parts = F.ceil(F.col(size) * 1000 / F.lit(max(total, 1))).cast("int").alias("_parts")
    large = F.broadcast(groups.where(F.col(size) * 1000 > total).select(key, parts))
    n_parts = F.coalesce("_parts", F.lit(1))
    split = rows.join(large, key, "left").withColumn("_part", F.pmod(F.xxhash64(spread_by), n_parts).cast("int"))
    copies = groups.join(large, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
    return split.drop("_parts").join(copies.drop("_parts"), [key, "_part"]).drop("_part")


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a table that must be small (a vocabulary, pivots); refuse otherwise."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work (HTML cleaning, segmentation, tokenising) every core.

    Rows are always dealt round-robin: the number of splits does not tell how rows lie in them.  A
    Parquet file of any size may be one row group, which one task reads while the file's other splits are
    empty.  Moving a text takes far less time than the work on it.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    return df.repartition(max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))
