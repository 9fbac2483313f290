"""Topic-model jobs: train on the segmented training corpus, describe, publish, save, score.

Training reads ``train_lines`` and ``stopword_lines``; scoring reads the
keyed archive corpus ``corpus_lines`` or raw ``articles``.  Every model is a
scoring ``PipelineModel`` that carries its own tokenizer, stop words and
vocabulary, so a saved model scores new text with exactly the training
vocabulary.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.segment import Segmenter
from quire.operators import features
from quire.operators import topics as TM
from quire.operators.articles import article_text
from quire.operators.mixtures import rank_doc_topics, render_theta
from quire.plans import corpus as C
from quire.runtime import scratch_path
from quire.sinks.files import export_mixture_lines, write_parquet, write_report
from quire.sources import jdbc
from quire.sources.catalog import table

log = logging.getLogger(__name__)

TOPICS = 20
ITERATIONS = 10
SEED = 7
REPORT_TERMS = 10
PUBLISHED_TERMS = 20
LABEL_TERMS = 5


@dataclass
class Trained:
    scorer: PipelineModel
    lda: object
    vocabulary: DataFrame
    counts: DataFrame
    docs: DataFrame
    vectors: DataFrame
    n_docs: int
    prepare_seconds: float
    train_seconds: float


# Training documents in a partition; results depend on it, so it does not follow the cluster.
DOCUMENTS_PER_PARTITION = 20_000


@dataclass
class Prepared:
    """Documents as tokens (kept in memory), with their term counts and vocabulary."""

    tokens: DataFrame
    counts: DataFrame
    vocabulary: DataFrame


def prepare(docs: DataFrame, stop: DataFrame, vocab_size: int, token_filter: str = "short") -> Prepared:
    """Tokenise ``docs`` (``doc_id``, ``line``) and choose their vocabulary; both are computed here."""
    # Read twice (vocabulary, then vectors): kept rather than re-tokenised.
    # Fixed partitions in document order: the fitted model does not depend on the cluster's cores.
    partitions = max(8, -(-docs.count() // DOCUMENTS_PER_PARTITION))
    tokens = features.document_tokens(docs, "line", stop, token_filter)
    tokens = tokens.repartition(partitions, "doc_id").sortWithinPartitions("doc_id").persist()
    counts = features.term_counts(tokens)
    vocabulary = features.build_vocabulary(counts, vocab_size).persist()
    vocabulary.count()
    return Prepared(tokens, counts, vocabulary)


def train(
    spark: SparkSession,
    root: str,
    algorithm: str = "em",
    k: int = TOPICS,
    max_iter: int = ITERATIONS,
    vocab_size: int = C.DEFAULT_VOCAB_SIZE,
    token_filter: str = "short",
    seed: int = SEED,
    paths: list[str] | str | None = None,
    **options,
) -> Trained:
    """Tokenise the training corpus, choose its vocabulary and fit LDA.

    The corpus is ``train_lines`` or, if given, the text files at ``paths``.  ``options`` are
    ``doc_concentration``, ``topic_concentration`` and ``checkpoint_interval``.
    """
    algorithm = TM.resolve_algorithm(algorithm)
    started = time.time()
    stop = C.stopwords(spark, root)
    docs = C.training_documents(spark, root, paths)
    ready = prepare(docs, stop, vocab_size, token_filter)
    prepared = time.time()
    scorer, lda, vectors = TM.fit_topic_model(
        ready.tokens.select("doc_id", "tokens"),
        ready.vocabulary,
        token_filter,
        k=k,
        max_iter=max_iter,
        algorithm=algorithm,
        seed=seed,
        **options,
    )
    finished = time.time()
    n_docs = vectors.count()
    ready.tokens.unpersist()
    log.info("prepared %d documents in %.1fs, trained in %.1fs", n_docs, prepared - started, finished - prepared)
    return Trained(
        scorer, lda, ready.vocabulary, ready.counts, docs, vectors, n_docs, prepared - started, finished - prepared
    )


def topic_weights(spark: SparkSession, root: str, algorithm: str, **options) -> DataFrame:
    t = train(spark, root, algorithm, **options)
    return TM.topic_term_weights(t.lda, t.vocabulary)


def fit_topics_em(spark: SparkSession, root: str, **options) -> DataFrame:
    """Every topic's normalised term weights under an EM-trained model; ``options`` as in ``train``."""
    return topic_weights(spark, root, "em", **options)


def fit_topics_online(spark: SparkSession, root: str, **options) -> DataFrame:
    """Every topic's normalised term weights under an online-trained model; ``options`` as in ``train``."""
    return topic_weights(spark, root, "online", **options)


def average_log_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """``n_docs``, ``avg_log_likelihood``: the EM model's training log-likelihood per document."""
    t = train(spark, root, "em")
    value = t.lda.trainingLogLikelihood() / t.n_docs
    return spark.createDataFrame([(t.n_docs, float(value))], "n_docs bigint, avg_log_likelihood double")


def training_mixtures(spark: SparkSession, root: str) -> DataFrame:
    """Mixture of every training document (re-inferred) under the EM model."""
    t = train(spark, root, "em")
    return TM.infer_from_vectors(t.lda, t.vectors, ["doc_id"])


def describe(spark: SparkSession, root: str, n: int = REPORT_TERMS, algorithm: str = "em") -> DataFrame:
    t = train(spark, root, algorithm)
    return TM.describe_topics(t.lda, t.vocabulary, n)


def label_topics(spark: SparkSession, root: str) -> DataFrame:
    return TM.topic_labels(describe(spark, root, LABEL_TERMS))


def report_lines(described: DataFrame, n_terms: int = REPORT_TERMS) -> DataFrame:
    """``TOPIC t`` then ``term<TAB>weight`` lines per topic, numbered from 0."""
    block = n_terms + 1
    headers = described.select("topic").distinct().select(
        (F.col("topic") * block).cast("bigint").alias("line_no"),
        F.concat(F.lit("TOPIC "), F.col("topic").cast("string")).alias("line"),
    )
    rows = described.select(
        (F.col("topic") * block + F.col("rank")).cast("bigint").alias("line_no"),
        F.concat(F.col("term"), F.lit("\t"), F.col("weight").cast("string")).alias("line"),
    )
    return headers.unionByName(rows)


def topic_report(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """The readable topic report of an EM model, written as one ordered text file."""
    t = train(spark, root, "em")
    lines = report_lines(TM.describe_topics(t.lda, t.vocabulary, REPORT_TERMS))
    write_report(lines, output_dir or scratch_path(spark, "topic-report"))
    return lines


def train_and_report(
    spark: SparkSession, root: str, algorithm: str = "em", output_dir: str | None = None
) -> DataFrame:
    """Train, then report corpus figures, likelihood (EM), timings and every topic's top terms."""
    t = train(spark, root, algorithm)
    target = (output_dir or scratch_path(spark, "train-report")).rstrip("/")
    summary = features.corpus_summary(t.docs, t.counts, t.vocabulary).first()
    figures = {
        "n_docs": summary.n_docs,
        "n_terms": summary.n_terms,
        "vocab_size": summary.vocab_size,
        "n_tokens": summary.n_tokens,
        "prepare_seconds": round(t.prepare_seconds, 3),
        "train_seconds": round(t.train_seconds, 3),
    }
    if TM.resolve_algorithm(algorithm) == "em":
        figures["avg_log_likelihood"] = t.lda.trainingLogLikelihood() / t.n_docs
    log.info("training summary %s", figures)
    spark.createDataFrame([(k, str(v)) for k, v in figures.items()], "name string, value string").coalesce(1).write.mode(
        "errorifexists"
    ).csv(f"{target}/summary", header=True)
    lines = report_lines(TM.describe_topics(t.lda, t.vocabulary, REPORT_TERMS))
    write_report(lines, f"{target}/topics")
    return lines


def published_topics(t: Trained) -> DataFrame:
    """``id``, ``terms`` (20 weighted pairs) and ``label`` (5 terms) per topic."""
    described = TM.describe_topics(t.lda, t.vocabulary, PUBLISHED_TERMS)
    terms = TM.topic_terms_line(described)
    labels = TM.topic_labels(described, LABEL_TERMS).withColumnRenamed("terms", "label")
    return terms.join(labels, "id")


def save_scorer(t: Trained, path: str) -> str:
    t.scorer.write().save(path)
    return path


def train_and_publish(
    spark: SparkSession, root: str, algorithm: str = "em", output_dir: str | None = None
) -> DataFrame:
    """Train (vocabulary 100,000), save the model, publish the topic and label tables, score training docs."""
    t = train(spark, root, algorithm, vocab_size=100_000)
    target = (output_dir or scratch_path(spark, "publish")).rstrip("/")
    save_scorer(t, f"{target}/model")
    published = published_topics(t)
    write_parquet(published.select("id", "terms", F.lit(None).cast("string").alias("memo")), f"{target}/topics")
    write_parquet(published.select("id", F.col("label").alias("terms")), f"{target}/topics_5word")
    write_parquet(TM.infer_from_vectors(t.lda, t.vectors, ["doc_id"]), f"{target}/training_mixtures")
    return published


def saved_model_path(spark: SparkSession, root: str, algorithm: str = "em", path: str | None = None) -> str:
    """Train with the publishing settings and save the scoring model (at ``path``); returns its path."""
    t = train(spark, root, algorithm, vocab_size=100_000)
    return save_scorer(t, path or scratch_path(spark, "model"))


def scoring_model(spark: SparkSession, root: str, model_path: str | None = None) -> PipelineModel:
    """The model saved at ``model_path``; without one, a model trained and saved now."""
    return PipelineModel.load(model_path or saved_model_path(spark, root))


def save_model(spark: SparkSession, root: str) -> DataFrame:
    """Save a fitted model with its vocabulary; one row describing what was saved."""
    path = saved_model_path(spark, root)
    model = PipelineModel.load(path)
    lda = TM.lda_stage(model)
    vocab = TM.model_vocabulary(spark, model)
    return spark.createDataFrame(
        [(path, int(lda.topicsMatrix().numCols), int(lda.vocabSize()), vocab.count())],
        "path string, k int, vocab_size int, vocabulary_terms bigint",
    )


def load_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Load a saved model; returns its vocabulary ``term``, ``term_id`` as seen by the scorer."""
    model = scoring_model(spark, root, model_path)
    return TM.model_vocabulary(spark, model)


def score_corpus(model: PipelineModel, spark: SparkSession, root: str) -> DataFrame:
    """Mixtures of the keyed archive corpus lines under a scoring model."""
    docs = C.keyed_corpus(spark, root)
    return TM.infer_topics(model, docs).select("path", "line_no", "doc_id", "theta")


def infer_archive_topics(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Keyed archive corpus scored with a saved (reloaded) model."""
    model = scoring_model(spark, root, model_path)
    return score_corpus(model, spark, root)


def score_history(
    spark: SparkSession, root: str, output_dir: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Score the whole keyed archive with a saved model; store a table and ``(id,[...])`` lines."""
    model = scoring_model(spark, root, model_path)
    scored = score_corpus(model, spark, root).select("doc_id", "theta")
    target = (output_dir or scratch_path(spark, "history")).rstrip("/")
    stored = write_parquet(scored, f"{target}/table")
    export_mixture_lines(stored, f"{target}/lines", id_col="doc_id")
    return stored


def train_and_score(
    spark: SparkSession, root: str, algorithm: str = "online", output_dir: str | None = None
) -> DataFrame:
    """Train with the byte-length filter, save, reload, and score the keyed archive corpus."""
    t = train(spark, root, algorithm, token_filter="bytes")
    target = (output_dir or scratch_path(spark, "train-score")).rstrip("/")
    save_scorer(t, f"{target}/model")
    model = PipelineModel.load(f"{target}/model")
    scored = write_parquet(score_corpus(model, spark, root), f"{target}/scores")
    export_mixture_lines(scored, f"{target}/lines", id_col="doc_id")
    write_report(report_lines(TM.describe_topics(t.lda, t.vocabulary, REPORT_TERMS)), f"{target}/report")
    first = scored.orderBy("path", "line_no").limit(1)
    for row in rank_doc_topics(first.select("doc_id", "theta"), id_col="doc_id").collect():
        log.info("first document topic %d weight %r", row.topic, row.weight)
    return scored


def score_articles(
    spark: SparkSession,
    root: str,
    location: str | None = None,
    model_path: str | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Raw HTML articles to mixtures with their app, appended to the article mixture table.

    The model is loaded once per job; ``location`` is a ``jdbc:`` URL or a
    Parquet folder (default: a fresh folder).
    """
    model = scoring_model(spark, root, model_path)
    scored = score_article_rows(model, table(spark, root, "articles"), table(spark, root, "seg_dictionary"))
    return jdbc.append_rows(scored, location or scratch_path(spark, "article-mixtures"), "art_distri_on_topic", properties)


def score_article_rows(model: PipelineModel, articles: DataFrame, dictionary: DataFrame | Segmenter) -> DataFrame:
    """``articleid``, ``appid``, ``theta`` (comma-joined) for every row with content."""
    docs = article_text(articles, dictionary, keep=["articleid", "appid"])
    scored = TM.infer_topics(model, docs)
    return scored.select("articleid", "appid", render_theta(F.col("theta")).alias("theta"))


def publish_topics(
    spark: SparkSession, root: str, location: str | None = None, properties: dict | None = None
) -> DataFrame:
    """Append each topic's 20 weighted terms to the topics table (``id``, ``terms``, ``memo``)."""
    t = train(spark, root, "em")
    rows = TM.topic_terms_line(TM.describe_topics(t.lda, t.vocabulary, PUBLISHED_TERMS)).select(
        "id", "terms", F.lit(None).cast("string").alias("memo")
    )
    target = location or scratch_path(spark, "topics")
    jdbc.append_rows(rows, target, "topics", properties)
    return jdbc.read_table(spark, target, "topics", properties)


def publish_topic_labels(
    spark: SparkSession, root: str, location: str | None = None, properties: dict | None = None
) -> DataFrame:
    """Append each topic's five-term label to the label table (``id``, ``terms``)."""
    rows = label_topics(spark, root)
    target = location or scratch_path(spark, "topic-labels")
    jdbc.append_rows(rows, target, "topics_5word", properties)
    return jdbc.read_table(spark, target, "topics_5word", properties)


def store_term_counts(
    spark: SparkSession, root: str, location: str | None = None, properties: dict | None = None
) -> DataFrame:
    """Append training term counts as (``name``, ``count``) rows and read the table back."""
    counts = C.training_term_counts(spark, root).select(
        F.col("term").alias("name"), F.col("term_count").alias("count")
    )
    target = location or scratch_path(spark, "term-counts")
    jdbc.append_rows(counts, target, "blog", properties)
    return jdbc.read_table(spark, target, "blog", properties)
