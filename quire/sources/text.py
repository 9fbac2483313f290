"""Readers for the text layouts the service exchanges.

* corpus files: one document per line (``read_corpus_files``);
* keyed corpus lines ``id,word word ...`` (``parse_keyed_lines``);
* stop-word files, saved vocabularies ``(term,index)`` and stored topic
  mixtures ``(id,[p0,p1,...])``.

Parsers take a DataFrame of lines (``path``, ``line_no``, ``line``) so the
same code serves files read here and line tables kept elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.functions.text import java_trim
from quire.runtime import freeze, small_side

_INT64 = r"[+-]?[0-9]+"
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_MIXTURE_LINE = r"^\((" + _INT64 + r"),\[(" + _NUMBER + r"(?:," + _NUMBER + r")*)\]\)\z"
_VOCAB_LINE = r"(?s)^\((.*),([0-9]+)\)\z"


def read_corpus_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Every line of every given text file, with its file path and 0-based line position.

    Lines are kept exactly as stored (no trimming or splitting).  A large
    file is read in several splits; each line's position is its offset
    within its split plus the lines of the earlier splits of the same file,
    which only needs a count per split.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(paths).select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_in_task"),
    )
    raw = freeze(raw)
    splits = raw.groupBy("path", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_in_task").alias("first_row")
    )
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return (
        raw.join(small_side(splits.select("path", "block_start", "first_row", "offset")), ["path", "block_start"])
        .select(
            "path",
            (F.col("offset") + F.col("row_in_task") - F.col("first_row")).alias("line_no"),
            "text",
        )
    )


def read_corpus(lines: DataFrame) -> DataFrame:
    """A line table as a corpus: ``path``, ``line_no``, ``text`` exactly as stored."""
    return lines.select("path", "line_no", F.col("line").alias("text"))


def _keyed_parts(lines: DataFrame) -> DataFrame:
    stripped = F.regexp_replace("line", r",+\z", "")
    return (
        lines.withColumn("_stripped", stripped)
        .withColumn("_fields", F.split("_stripped", ",", -1))
        .withColumn(
            "_id",
            F.when(
                F.element_at("_fields", 1).rlike(r"^" + _INT64 + r"\z"),
                F.expr("try_cast(element_at(_fields, 1) AS bigint)"),
            ),
        )
    )


def parse_keyed_lines(lines: DataFrame) -> DataFrame:
    """Well-formed ``id,text`` lines: ``path``, ``line_no``, ``doc_id``, ``text``.

    Trailing commas are removed first; the line must then split at commas
    into exactly two fields, the first a signed 64-bit integer written with
    digits only.  Repeated ids stay.
    """
    parts = _keyed_parts(lines)
    return parts.where((F.size("_fields") == 2) & F.col("_id").isNotNull()).select(
        "path", "line_no", F.col("_id").alias("doc_id"), F.try_element_at("_fields", F.lit(2)).alias("text")
    )


def rejected_keyed_lines(lines: DataFrame) -> DataFrame:
    """The lines ``parse_keyed_lines`` drops, each with a reason: blank, field_count or bad_id."""
    parts = _keyed_parts(lines)
    reason = (
        F.when(F.col("_stripped") == "", F.lit("blank"))
        .when(F.size("_fields") != 2, F.lit("field_count"))
        .when(F.col("_id").isNull(), F.lit("bad_id"))
    )
    return (
        parts.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("path", "line_no", "line", "reason")
    )


def read_stopwords(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct stop words: each line trimmed of code points up to U+0020, blanks dropped, case kept."""
    word = java_trim(F.col(line_col))
    return lines.select(word.alias("word")).where(F.col("word") != "").distinct()


def read_vocabulary(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(term,index)`` lines as ``term``, ``term_id``; the index follows the last comma."""
    return (
        lines.where(F.col(line_col).rlike(_VOCAB_LINE))
        .select(
            F.regexp_extract(F.col(line_col), _VOCAB_LINE, 1).alias("term"),
            F.regexp_extract(F.col(line_col), _VOCAB_LINE, 2).alias("_index"),
        )
        .select("term", F.expr("try_cast(_index AS int)").alias("term_id"))
        .where(F.col("term_id").isNotNull())
    )


def read_doc_topics(lines: DataFrame) -> DataFrame:
    """Stored ``(id,[p0,...])`` mixture lines as ``path``, ``line_no``, ``articleid``, ``theta``.

    Lines of any other form, truncated ones included, are dropped; repeated
    ids and lines are kept.
    """
    return (
        lines.where(F.col("line").rlike(_MIXTURE_LINE))
        .select(
            "path",
            "line_no",
            F.regexp_extract("line", _MIXTURE_LINE, 1).alias("_id"),
            F.regexp_extract("line", _MIXTURE_LINE, 2).alias("_values"),
        )
        .select(
            "path",
            "line_no",
            F.expr("try_cast(_id AS bigint)").alias("articleid"),
            F.transform(F.split("_values", ","), lambda v: v.cast("double")).alias("theta"),
        )
        .where(F.col("articleid").isNotNull())
    )
