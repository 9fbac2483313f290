"""Operators over the article archive (``articleid``, ``appid``, ``content``, ``updated_at``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.functions import text as T
from quire.functions.segment import Segmenter, as_segmenter
from quire.operators.indexing import index_by_order
from quire.runtime import spread

LAST_TIME = (1 << 63) - 1


def select_articles(articles: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Id and HTML of every row with content; empty content is kept, nothing deduplicated."""
    return articles.where(F.col("content").isNotNull()).select("articleid", "content", *(extra or []))


def latest_article_versions(articles: DataFrame) -> DataFrame:
    """One row per article id: the latest ``updated_at``, then the greatest content (null lowest).

    A partial/final aggregate: revisions of a hot id are reduced map-side
    before they are shuffled.
    """
    newest = F.max_by(
        F.struct("appid", "content", "updated_at"),
        F.struct("updated_at", F.col("content").isNotNull(), "content", "appid"),
    )
    return (
        articles.groupBy("articleid")
        .agg(newest.alias("_row"))
        .select("articleid", "_row.appid", "_row.content", "_row.updated_at")
    )


def article_history(articles: DataFrame) -> DataFrame:
    """Every version of every article and when it was current: ``version``, ``articleid``, ``content``,
    ``updated_at``, ``since``, ``until`` (microseconds; ``until`` is the time of the next version).

    Versions are numbered by article and time, so a version's successor is found by its number
    and an article with very many revisions needs no task of its own.
    """
    stamped = articles.groupBy("articleid", "updated_at").agg(F.max("content").alias("content"))
    order = [F.asc("articleid"), F.asc("updated_at")]
    times = index_by_order(stamped.select("articleid", "updated_at"), order, "version").withColumn(
        "since", F.unix_micros("updated_at")
    )
    following = times.select("articleid", (F.col("version") - 1).alias("version"), F.col("since").alias("until"))
    dated = times.join(following, ["articleid", "version"], "left").fillna(LAST_TIME, ["until"])
    return dated.join(stamped, ["articleid", "updated_at"])


def preview_articles(articles: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` articles with content by id, time and content, with a 1-based ``rank``."""
    order = [F.asc("articleid"), F.asc("updated_at"), F.asc("content")]
    first = select_articles(articles, ["updated_at"]).orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order))
    return first.select(rank.cast("int").alias("rank"), "articleid", "content")


def article_text(
    articles: DataFrame,
    dictionary: DataFrame | Segmenter,
    strip_latin: bool = True,
    content_col: str = "content",
    keep: list[str] | None = None,
) -> DataFrame:
    """Cleaned, segmented, normalised ``text`` of each row with non-null content.

    Words are those of a ``dictionary`` table, or what a segmenter of the caller's own makes of the text.
    """
    cols = keep if keep is not None else ["articleid"]
    plain = spread(articles.where(F.col(content_col).isNotNull())).select(
        *cols, T.html_to_text(F.col(content_col)).alias("_plain")
    )
    segmented = as_segmenter(dictionary)(plain, "_plain", "_segmented")
    return segmented.select(*cols, T.normalize_text(F.col("_segmented"), strip_latin).alias("text"))
