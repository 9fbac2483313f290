"""How topics hold together, differ between models and change over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.functions import text as T
from quire.operators.mixtures import has_weight
from quire.runtime import small_side


def label_coherence(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """``labels`` (``id``, ``terms``) with ``coherence`` and ``missing_words``, judged by ``docs`` (``text``).

    Coherence is the mean normalised pointwise mutual information of all pairs of a label's
    words over documents.  Only words of labels are followed, and only pairs within a label.
    """
    words = labels.select("id", F.explode(F.array_distinct(F.split("terms", ","))).alias("word")).where("word <> ''")
    keyed = docs.select(F.monotonically_increasing_id().alias("doc"), F.array_distinct(T.tokenize(F.col("text"))).alias("tokens"))
    hits = keyed.select("doc", F.explode("tokens").alias("word")).join(small_side(words), "word")
    held = hits.groupBy("doc", "id").agg(F.sort_array(F.collect_set("word")).alias("words"))
    # Each word with itself, and with every later one.
    pairs = held.select("id", F.explode("words").alias("a"), "words").select("id", "a", F.explode("words").alias("b"))
    counts = pairs.where("a <= b").groupBy("id", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    single = counts.where("a = b").select("id", F.col("a").alias("word"), "n")

    measured = words.join(single, ["id", "word"], "left").fillna(0, ["n"])
    sides = lambda name: measured.select("id", F.col("word").alias(name), F.col("n").alias(f"n_{name}"))
    together = counts.where("a < b").select("id", "a", "b", F.col("n").alias("n_both"))
    of_pairs = sides("a").join(sides("b"), "id").where("a < b").join(together, ["id", "a", "b"], "left")
    n = F.lit(docs.count()).cast("double")
    score = (
        F.when(F.col("n_both").isNull(), -1.0)
        .when(F.col("n_both") == n, 1.0)
        .otherwise(F.log(F.col("n_both") * n / (F.col("n_a") * F.col("n_b"))) / -F.log(F.col("n_both") / n))
    )
    means = of_pairs.where(n > 0).groupBy("id").agg(F.avg(score).alias("coherence"))
    missing = measured.groupBy("id").agg(F.count_if(F.col("n") == 0).cast("int").alias("missing_words"))
    return labels.select("id", "terms").join(means, "id", "left").join(missing, "id", "left").select(
        "id", "terms", "coherence", F.coalesce("missing_words", F.lit(0)).alias("missing_words")
    )


def topic_distances(one: DataFrame, other: DataFrame) -> DataFrame:
    """``topic``, ``other``, ``distance`` between all topics of two models given by ``topic``, ``term``, ``weight``.

    The distance is the square root of the Jensen-Shannon divergence in bits.  Terms are
    matched by text; each brings its weights in all topics, so terms are joined once.
    """
    by_term = lambda rows, name: rows.groupBy("term").agg(F.collect_list(F.struct("topic", "weight")).alias(name))


    def without_weight(rows: DataFrame) -> Column:
        """All topics of a model at weight zero, for terms that it does not know."""
        topics = sorted(r.topic for r in rows.select("topic").distinct().collect())
        return F.array(*[F.struct(F.lit(t).alias("topic"), F.lit(0.0).alias("weight")) for t in topics])

    joined = by_term(one, "p").join(by_term(other, "q"), "term", "full")
    pairs = joined.select(
        F.explode(F.coalesce("p", without_weight(one))).alias("p"), F.coalesce("q", without_weight(other)).alias("q")
    ).select("p", F.explode("q").alias("q"))
    p, q = F.col("p.weight"), F.col("q.weight")
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    sums = pairs.groupBy(F.col("p.topic").alias("topic"), F.col("q.topic").alias("other")).agg(F.sum(part(p) + part(q)).alias("bits"))
    inside = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("bits") / 2))
    return sums.select("topic", "other", F.sqrt(inside).alias("distance"))


def first_months(articles: DataFrame) -> DataFrame:
    """``articleid``, ``month``: the first day of the UTC month in which each article first appeared."""
    days = F.floor(F.unix_micros(F.min("updated_at")) / F.lit(86_400_000_000)).cast("int")
    return articles.groupBy("articleid").agg(F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month").alias("month"))


def topic_trends(articles: DataFrame, latest: DataFrame, mixtures: DataFrame) -> DataFrame:
    """Mean weight of every topic per app and month of first publication, beside the month before.

    ``articles`` has all revisions, ``latest`` the current one of each article, and ``mixtures``
    one ``theta`` per article.  Months are those of UTC.  Returns ``appid``, ``month``, ``topic``,
    ``articles``, ``share``, ``previous_share``.
    """
    first = first_months(articles)
    dated = mixtures.where(has_weight(F.col("theta"))).join(first, "articleid").join(latest.select("articleid", "appid"), "articleid")
    weights = dated.select("appid", "month", F.posexplode("theta").alias("topic", "weight"))
    shares = weights.groupBy("appid", "month", "topic").agg(F.count(F.lit(1)).alias("articles"), F.avg("weight").alias("share"))
    earlier = Window.partitionBy("appid", "topic").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    return shares.withColumn("previous_share", F.when(follows, F.lag("share").over(earlier)))
