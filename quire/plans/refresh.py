"""A recommendation table that follows the article archive.

The first run scores every article and relates all of them.  Later runs score only
articles whose current version is new or changed, drop those that lost their content,
and correct exactly the lists that these enter or leave.  The result is the same as if
everything were computed anew.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.vectors import quantize
from quire.operators import topics as TM
from quire.operators.articles import article_text, latest_article_versions
from quire.operators.mixtures import has_weight, label_keywords, top_topics_expr
from quire.operators.related import update_lists
from quire.plans import modelling
from quire.plans.neighbors import NEIGHBOURS
from quire.runtime import freeze, scratch_path
from quire.sinks import versions
from quire.sources.catalog import table

COLUMNS = ["articleid", "theta", "neighbours", "keywords"]


def model_at(spark: SparkSession, root: str, location: str, model_path: str | None = None) -> str:
    """The path of the model to score with: the given one, or that of ``location``, trained on its first use."""
    path = model_path or f"{location}/model"
    if not versions.exists(spark, path):
        if model_path:
            raise FileNotFoundError(f"no saved model at {model_path}")
        modelling.saved_model_path(spark, root, path=path)
    return path


def current_versions(articles: DataFrame, model_path: str) -> DataFrame:
    """Every article with content: ``articleid``, ``content`` and the ``state`` that its score depends on."""
    latest = latest_article_versions(articles).where(F.col("content").isNotNull())
    state = F.sha2(F.concat(F.lit(model_path + "\n"), F.col("content")).cast("binary"), 256)
    return latest.select("articleid", "content", state.alias("state"))


def refresh_archive(
    articles: DataFrame, dictionary: DataFrame, model_path: str, location: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Bring the tables ``mixtures`` and ``recommendations`` below ``location`` in line with ``articles``."""
    spark = articles.sparkSession
    mixtures = versions.newest(spark, f"{location}/mixtures")
    stored = versions.newest(spark, f"{location}/recommendations")
    current = current_versions(articles, model_path)
    if mixtures is None or stored is None:
        mixtures = spark.createDataFrame([], "articleid bigint, state string, theta array<double>")
        stored = spark.createDataFrame([], "articleid bigint, related array<struct<d2:bigint,id:bigint>>")
        first = True
    else:
        first = False
    key = ["articleid", "state"]
    changed = current.join(mixtures.select(*key), key, "left_anti")
    model = PipelineModel.load(model_path)
    scored = TM.infer_topics(model, article_text(changed, dictionary, keep=key)).select(*key, "theta", F.lit(True).alias("fresh"))
    steady = mixtures.join(current.select(*key), key, "left_semi").select(*key, "theta", F.lit(False).alias("fresh"))
    # Read several times below: scored once.
    rows = freeze(scored.unionByName(steady))
    n_fresh, n_steady = rows.agg(F.count_if("fresh"), F.count_if(~F.col("fresh"))).first()
    if not first and n_fresh == 0 and n_steady == mixtures.count():
        return stored.select(*COLUMNS)

    theta = F.col("theta")
    points = rows.select(F.col("articleid").alias("id"), quantize(theta).alias("vec"), has_weight(theta).alias("asks"), "fresh")
    lists = update_lists(points, stored.select(F.col("articleid").alias("id"), "related"), k)
    labels = TM.topic_labels(TM.describe_topics(model, TM.model_vocabulary(spark, model), modelling.LABEL_TERMS))
    tops = rows.select("articleid", "theta", F.when(has_weight(theta), top_topics_expr(theta, 2)).alias("top_topics"))
    worded = label_keywords(tops, labels, "articleid", 2)
    neighbours = F.array_join(F.transform("related.id", lambda i: i.cast("string")), ",")
    result = worded.join(lists.withColumnRenamed("id", "articleid"), "articleid", "left").select(
        "articleid",
        "theta",
        F.when(has_weight(theta), F.coalesce(neighbours, F.lit(""))).alias("neighbours"),
        F.when(has_weight(theta), F.col("keywords")).alias("keywords"),
        "related",
    )
    # The mixtures come last: should a run fail in between, the next one does its work again.
    published = versions.publish(result, f"{location}/recommendations")
    versions.publish(rows.select(*key, "theta"), f"{location}/mixtures")
    return published.select(*COLUMNS)


def refresh_recommendations(
    spark: SparkSession, root: str, location: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Every archived article's mixture, five nearest others and keywords, kept below ``location``.

    Without ``model_path`` a model is trained and saved there on the first run.  An article
    without a known word has neither neighbours nor keywords, but can be a neighbour.
    """
    location = (location or scratch_path(spark, "recommendations")).rstrip("/")
    path = model_at(spark, root, location, model_path)
    return refresh_archive(table(spark, root, "articles"), table(spark, root, "seg_dictionary"), path, location)
