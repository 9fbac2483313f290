"""Shards that all hold the same mixture of sources, in DataFrame functions only.

Rows are shuffled by a seeded hash within their source, and a row's place there
is expressed as a fraction of the source's size.  Sorting all rows by that
fraction interleaves the sources in proportion, so every contiguous stretch of
the order has nearly the mixture of the whole.  The order is cut into shards
whose row counts differ by at most one.

Both orders are numbered in parallel (range partitions, each numbered from the
count of rows before it), so a source that holds most rows is spread over many
tasks.

Edge cases: a null source is a source of its own; repeated rows are placed one
by one; with fewer rows than shards the last shards stay empty; an empty table
gives an empty result.  Columns named shard or slot are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.indexing import index_by_order
from quire.sources.catalog import table


def interleave(rows: DataFrame, source: Column, identity: Column, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot``, the gapless position in it.

    ``source`` names what the mixture is made of, ``identity`` tells rows apart; equal
    identities are in no particular order.  Both sorts carry all columns, so pass narrow
    rows and join wide columns afterwards.
    """
    held = rows.select(
        F.struct(*[rows[c] for c in rows.columns if c not in ("shard", "slot")]).alias("row"),
        source.alias("source"),
        F.xxhash64(F.lit(seed), identity).alias("shuffled"),
        identity.cast("string").alias("identity"),
    )
    within = index_by_order(held, ["source", "shuffled", "identity"], "place")
    sources = within.groupBy(F.col("source").alias("_source")).agg(
        F.min("place").alias("_first"), F.count(F.lit(1)).alias("_size")
    )
    fraction = (F.col("place") - F.col("_first") + 0.5) / F.col("_size")
    spread = within.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "row", fraction.alias("fraction"), "place"
    )
    mixed = index_by_order(spread, ["fraction", "place"], "position")
    total = mixed.count()
    total = max(total, 1)
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return mixed.withColumn("shard", F.expr(f"(position * {shards}) div {total}")).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("position") - first).alias("slot")
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 length plus 8.  The law is ``rows``: shard row counts
    differ by at most one.
    """
    docs = table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        "source",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = interleave(rows, rows["source"], F.struct("doc_id", "text_crc32"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
