"""Operators over stored topic mixtures (``articleid``, ``theta``).

Per-article reductions are partial/final aggregates (``max_by``/``min_by``),
so an article id repeated on a third of all lines is still combined
map-side.  Per-article rankings of topics work inside each row with array
functions and need no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.vectors import euclidean_distance
from quire.runtime import small_side


def dedupe_by_id(mixtures: DataFrame) -> DataFrame:
    """One mixture per article: the one on the greatest (``path``, ``line_no``), the last written."""
    return mixtures.groupBy("articleid").agg(
        F.max_by("theta", F.struct("path", "line_no")).alias("theta")
    )


def rescoring_distance(mixtures: DataFrame) -> DataFrame:
    """L2 distance between each article's first and last written mixture (articles with 2+ lines)."""
    order = F.struct("path", "line_no")
    per_article = (
        mixtures.groupBy("articleid")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min_by("theta", order).alias("_first"),
            F.max_by("theta", order).alias("_last"),
        )
        .where(F.col("_n") >= 2)
    )
    return per_article.select("articleid", euclidean_distance(F.col("_first"), F.col("_last")).alias("distance"))


def rank_doc_topics(mixtures: DataFrame, id_col: str = "articleid") -> DataFrame:
    """Every (article, topic) with its ``position`` by weight ascending, ties by topic."""
    pairs = F.array_sort(
        F.transform("theta", lambda w, i: F.struct(w.alias("weight"), i.alias("topic")))
    )
    return mixtures.select(id_col, F.posexplode(pairs).alias("_pos", "_pair")).select(
        id_col,
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_pair.topic").cast("int").alias("topic"),
        F.col("_pair.weight").alias("weight"),
    )


def top_topics_expr(theta, n: int = 2):
    """Indices of the ``n`` largest weights, weight descending, ties by index ascending."""
    pairs = F.array_sort(
        F.transform(theta, lambda w, i: F.struct((-w).alias("neg_weight"), i.alias("topic")))
    )
    return F.transform(F.slice(pairs, 1, n), lambda s: s["topic"].cast("int"))


def has_weight(theta):
    return F.exists(theta, lambda w: w > 0)


def top_topics(mixtures: DataFrame, n: int = 2, id_col: str = "articleid") -> DataFrame:
    """``top_topics`` of every mixture with a positive weight; all-zero mixtures give no row."""
    return mixtures.where(has_weight(F.col("theta"))).select(
        id_col, top_topics_expr(F.col("theta"), n).alias("top_topics")
    )


def label_keywords(tops: DataFrame, labels: DataFrame, id_col: str = "articleid", n: int = 2) -> DataFrame:
    """Comma-joined labels of each row's ``top_topics``, in order; missing labels are skipped.

    The label table has one row per topic, so it is joined once per rank
    position on the broadcast side instead of re-grouping exploded rows.
    """
    table = small_side(labels.select(F.col("id").alias("_topic"), F.col("terms").alias("_terms")))
    out = tops
    parts = []
    for i in range(n):
        topic_i = F.try_element_at(F.col("top_topics"), F.lit(i + 1))
        label_i = table.select(F.col("_topic").alias(f"_t{i}"), F.col("_terms").alias(f"_l{i}"))
        out = out.withColumn(f"_k{i}", topic_i).join(label_i, F.col(f"_k{i}") == F.col(f"_t{i}"), "left")
        parts.append(F.col(f"_l{i}"))
    keep = [c for c in tops.columns]
    return out.select(*keep, F.concat_ws(",", *parts).alias("keywords"))


def topic_keywords(mixtures: DataFrame, labels: DataFrame, n: int = 2) -> DataFrame:
    """``articleid``, ``keywords``: labels of each article's ``n`` top topics."""
    return label_keywords(top_topics(mixtures, n), labels, "articleid", n).select("articleid", "keywords")


def render_theta(theta) -> "F.Column":
    """Values comma-joined in the JVM's shortest round-trip double rendering."""
    return F.array_join(F.transform(theta, lambda v: v.cast("string")), ",")


def render_mixture_line(id_col, theta) -> "F.Column":
    """``(ID,[V0,...,Vn])`` with no spaces."""
    return F.concat(F.lit("("), id_col.cast("string"), F.lit(",["), render_theta(theta), F.lit("])"))
