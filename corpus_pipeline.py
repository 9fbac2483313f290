"""The corpus pipeline: raw documents to packed training sequences.

Each stage is a function of (spark, docs, data_dir) that returns the documents it
keeps; the last returns the packed pieces with their token ids.  Between stages
the documents are written as Parquet to the folder shared by all executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.decontamination import without_benchmark_passages
from quire.llm.lines import without_repeated_lines
from quire.llm.packing import pack_documents
from quire.llm.quality import keep_good
from quire.llm.simhash import one_per_group
from quire.llm.storage import written
from quire.sources.catalog import table


def _quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, calibrated on ``labels``."""
    return keep_good(docs, table(spark, data_dir, "labels"))


def _lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has; those without a word left go."""
    shorter = without_repeated_lines(docs)
    return shorter.withColumn("n_chars", F.length("text").cast("bigint")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def _near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_group(docs)


def _benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``."""
    return without_benchmark_passages(docs, table(spark, data_dir, "benchmark"))


def _packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 2,048 tokens."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", _quality),
    ("line dedup", _lines),
    ("near duplicates", _near_duplicates),
    ("benchmark decontamination", _benchmarks),
    ("packing", _packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
