"""Related-article recommendation jobs.

A request (``article_requests``) carries a new article's HTML.  Its text is
cleaned, segmented and scored with the saved topic model; its five nearest
archived articles by quantised topic mixture are found with the exact
nearest-neighbour join, and the labels of its two heaviest topics
(``topics_5word``) become its keywords.  The model and the archive are
loaded once per job, never per request.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.functions.segment import Segmenter
from quire.functions.vectors import quantize
from quire.operators import knn
from quire.operators import topics as TM
from quire.operators.articles import article_history, article_text
from quire.operators.mixtures import has_weight, label_keywords, top_topics_expr
from quire.plans import modelling
from quire.plans.neighbors import NEIGHBOURS, distance_col, usable_mixtures
from quire.runtime import freeze, scratch_path, spread
from quire.sources import jdbc
from quire.sources.catalog import table

# Stop words used when modelling the multilingual document table.
DOCUMENT_STOPWORDS = "the of and to in is de la der en".split()


def request_mixtures(model: PipelineModel, requests: DataFrame, dictionary: DataFrame | Segmenter, *extra: str) -> DataFrame:
    """``request_id``, ``articleid``, ``extra``, ``theta`` of each distinct request with content and a known term.

    Stored before the mixtures are looked at: a condition on them would have every text cleaned,
    segmented and scored a second time.
    """
    distinct = requests.dropDuplicates(["request_id"])
    kept = ["request_id", "articleid", *extra]
    scored = TM.infer_topics(model, article_text(distinct, dictionary, keep=kept))
    return freeze(scored.select(*kept, "theta")).where(has_weight(F.col("theta")))


def neighbours_of_requests(queries: DataFrame, archive_points: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``request_id``, ``articleid``, ``rank``, ``related_id``, ``distance``, ``recommend_article``."""
    found = knn.knn_join(
        archive_points.select("id", "vec"),
        queries.select(F.col("request_id").alias("query_id"), quantize(F.col("theta")).alias("qvec")),
        k=k,
    )
    ranked = found.select(F.col("query_id").alias("request_id"), "rank", F.col("id").alias("related_id"), distance_col())
    lists = ranked.groupBy("request_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "related_id"))), lambda s: s["related_id"].cast("string")),
            ",",
        ).alias("neighbours")
    )
    ids = queries.select("request_id", "articleid")
    return ranked.join(lists, "request_id").join(ids, "request_id").select(
        "request_id",
        "articleid",
        "rank",
        "related_id",
        "distance",
        F.concat(F.lit("{"), F.col("articleid").cast("string"), F.lit(":"), "neighbours", F.lit("}")).alias(
            "recommend_article"
        ),
    )


def with_keywords(recommended: DataFrame, queries: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per request: ``neighbours``, ``keywords`` of its two top topics, ``result``."""
    lists = recommended.groupBy("request_id", "articleid").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "related_id"))), lambda s: s["related_id"].cast("string")),
            ",",
        ).alias("neighbours")
    )
    tops = queries.select("request_id", top_topics_expr(F.col("theta"), 2).alias("top_topics"))
    keywords = label_keywords(tops, labels, "request_id", 2).select("request_id", "keywords")
    return lists.join(keywords, "request_id").select(
        "request_id",
        "articleid",
        "neighbours",
        "keywords",
        F.concat("neighbours", F.lit(":"), "keywords").alias("result"),
    )


def _inputs(spark: SparkSession, root: str, model_path: str | None = None):
    model = modelling.scoring_model(spark, root, model_path)
    queries = request_mixtures(model, table(spark, root, "article_requests"), table(spark, root, "seg_dictionary"))
    return queries, usable_mixtures(spark, root)


def recommend(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Five nearest archived articles of every requested article, with ``{id:n1,...,n5}``."""
    queries, points = _inputs(spark, root, model_path)
    return neighbours_of_requests(queries, points)


def recommend_with_keywords(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Nearest archived articles plus topic keywords of every request, as ``n1,...,n5:words``."""
    queries, points = _inputs(spark, root, model_path)
    return with_keywords(neighbours_of_requests(queries, points), queries, table(spark, root, "topics_5word"))


def neighbours_at_request_time(queries: DataFrame, versions: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` articles nearest to every request among the versions current when it came.

    ``queries`` has ``request_id``, ``articleid``, ``received_at``, ``theta``; ``versions`` the
    columns of ``article_history`` with ``theta`` for the content.
    """
    # Version numbers rise with article ids, so equal distances are ranked by article id.
    found = knn.knn_join(
        versions.select(F.col("version").alias("id"), quantize(F.col("theta")).alias("vec"), "since", "until"),
        queries.select(
            F.col("request_id").alias("query_id"), quantize(F.col("theta")).alias("qvec"),
            F.unix_micros("received_at").alias("at"),
        ),
        k=k,
        timed=True,
    ).select(F.col("query_id").alias("request_id"), "rank", F.col("id").alias("version"), distance_col())
    related = versions.select(
        "version", F.col("articleid").alias("related_id"), F.col("updated_at").alias("related_updated_at")
    )
    return found.join(related, "version").join(queries.select("request_id", "articleid"), "request_id").select(
        "request_id", "articleid", "rank", "related_id", "related_updated_at", "distance"
    )


def replay_requests(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Every past request answered from the archive as it stood when the request came.

    Judges a model without hindsight: what was written or changed later has no influence.
    Without ``model_path`` a model is trained first.
    """
    model = modelling.scoring_model(spark, root, model_path)
    words = table(spark, root, "seg_dictionary")
    queries = request_mixtures(model, table(spark, root, "article_requests"), words, "received_at")
    dated = ["version", "articleid", "updated_at", "since", "until"]
    texts = article_text(article_history(table(spark, root, "articles")), words, keep=dated)
    return neighbours_at_request_time(queries, freeze(TM.infer_topics(model, texts).select(*dated, "theta")))


def replace_recommendations(
    spark: SparkSession,
    root: str,
    location: str | None = None,
    model_path: str | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Replace the stored recommendations with this run's ``{Q:N1,...,N5}`` rows; returns the table.

    Over JDBC the table is truncated, then filled; a failed insert raises.
    """
    # An article requested with different contents keeps the result of its last request.
    recommended = recommend(spark, root, model_path)
    last = recommended.groupBy("articleid").agg(F.max_by("recommend_article", "request_id").alias("recommend_article"))
    rows = last.select("recommend_article")
    target = location or scratch_path(spark, "recommend-article")
    jdbc.replace_rows(rows, target, "recommend_article", properties)
    return jdbc.read_table(spark, target, "recommend_article", properties)


def related_documents_with_keywords(spark: SparkSession, root: str, seed: int = modelling.SEED) -> DataFrame:
    """For every document of ``documents``, its five nearest other documents by topic mixture and keywords.

    Text is flattened to one line and normalised without stripping Latin
    letters; an online model with 20 topics is trained on it.
    """
    docs = spread(table(spark, root, "documents")).select(
        "doc_id", T.normalize_text(T.flatten_lines(F.col("text")), strip_latin=False).alias("line")
    )
    stop = spark.createDataFrame([(w,) for w in DOCUMENT_STOPWORDS], "word string")
    ready = modelling.prepare(docs, stop, 10_000)
    vocab = ready.vocabulary
    _, lda, vectors = TM.fit_topic_model(
        ready.tokens.select("doc_id", "tokens"), vocab, "short", k=20, max_iter=10, algorithm="online", seed=seed
    )
    ready.tokens.unpersist()
    # The search and the keywords read them several times.
    mixtures = freeze(TM.infer_from_vectors(lda, vectors, ["doc_id"]))
    points = mixtures.select(F.col("doc_id").alias("id"), quantize(F.col("theta")).alias("vec"), "theta")
    queries = points.where(has_weight(F.col("theta"))).select(
        F.col("id").alias("query_id"), F.col("vec").alias("qvec")
    )
    found = knn.knn_join(points.select("id", "vec"), queries, k=NEIGHBOURS, exclude_self=True)
    labels = TM.topic_labels(TM.describe_topics(lda, vocab, 5))
    tops = mixtures.where(has_weight(F.col("theta"))).select(
        "doc_id", top_topics_expr(F.col("theta"), 2).alias("top_topics")
    )
    keywords = label_keywords(tops, labels, "doc_id", 2).select("doc_id", "keywords")
    return found.select(
        F.col("query_id").alias("doc_id"), "rank", F.col("id").alias("related_id"), distance_col()
    ).join(keywords, "doc_id", "left").select(
        "doc_id", "rank", "related_id", "distance", F.coalesce("keywords", F.lit("")).alias("keywords")
    )
