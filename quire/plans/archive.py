"""Jobs over the HTML article archive: selection, cleaning, segmentation, corpus preparation.

Tables: ``articles`` (``articleid``, ``appid``, ``content``, ``updated_at``)
and ``seg_dictionary`` (``word``, ``freq``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.functions.segment import as_segmenter
from quire.operators import articles as A
from quire.runtime import freeze, scratch_path
from quire.sources.catalog import table


def archive(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "articles")


def dictionary(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "seg_dictionary")


def select_archived_articles(spark: SparkSession, root: str) -> DataFrame:
    return A.select_articles(archive(spark, root))


def archived_article_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible plain text of every archived article with content."""
    rows = A.select_articles(archive(spark, root))
    return rows.select("articleid", T.html_to_text(F.col("content")).alias("text"))


def segmented_article_text(spark: SparkSession, root: str) -> DataFrame:
    rows = A.select_articles(archive(spark, root)).select("articleid", T.html_to_text(F.col("content")).alias("plain"))
    return as_segmenter(dictionary(spark, root))(rows, "plain", "text").select("articleid", "text")


def normalized_article_text(spark: SparkSession, root: str, strip_latin: bool = True) -> DataFrame:
    return A.article_text(archive(spark, root), dictionary(spark, root), strip_latin)


def prepare_corpus(
    spark: SparkSession,
    root: str,
    strip_latin: bool = True,
    keyed: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """HTML archive to a keyed (or unkeyed) segmented corpus, written as a folder of text lines.

    Returns one row per article row with content: ``articleid``, ``text``.
    Nothing is deduplicated: every revision and repeated row is a document.
    """
    docs = freeze(A.article_text(archive(spark, root), dictionary(spark, root), strip_latin))
    target = output_dir or scratch_path(spark, "corpus")
    line = F.concat(F.col("articleid").cast("string"), F.lit(","), F.col("text")) if keyed else F.col("text")
    docs.select(line.alias("line")).write.mode("errorifexists").text(target)
    return docs


def prepare_training_corpus(
    spark: SparkSession, root: str, strip_latin: bool = True, output_dir: str | None = None
) -> DataFrame:
    """HTML articles to an unkeyed training corpus, one document per line (empty lines kept)."""
    docs = freeze(A.article_text(archive(spark, root), dictionary(spark, root), strip_latin, keep=[]))
    target = output_dir or scratch_path(spark, "training-corpus")
    docs.select("text").write.mode("errorifexists").text(target)
    return docs


def latest_versions(spark: SparkSession, root: str) -> DataFrame:
    return A.latest_article_versions(archive(spark, root))


def preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return A.preview_articles(archive(spark, root), n)
