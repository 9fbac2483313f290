"""Latent Dirichlet allocation: fitting, describing and scoring topic models.

A saved topic model is one ``PipelineModel`` that carries the whole chain
from a ``text`` column to a mixture::

    TokenPreparer -> CountVectorizerModel -> LDAModel

so scoring always uses the training vocabulary and token filter.  Stop words
are left out of the vocabulary, so the vectoriser drops them like any unknown
term and a model need not carry them.  The vocabulary is chosen by ``build_vocabulary`` (ties broken by
term) and handed to ``CountVectorizerModel.from_vocabulary``.  Online training and
scoring are Spark's own; expectation maximisation is in ``em``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.clustering import LDA, DistributedLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.operators import em
from quire.operators.features import TOKEN_FILTERS
from quire.runtime import checkpoint_root, small_side

OUT_OF_VOCABULARY = "!!!"


class TokenPreparer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Tokenise a text column and keep tokens passing a length filter ("short" or "bytes")."""

    tokenFilter = Param(Params._dummy(), "tokenFilter", "short or bytes", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol: str = "text", outputCol: str = "raw_tokens", tokenFilter: str = "short"):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="raw_tokens", tokenFilter="short")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keep = TOKEN_FILTERS[self.getOrDefault(self.tokenFilter)]
        return dataset.withColumn(
            self.getOutputCol(),
            F.coalesce(keep(T.tokenize(F.col(self.getInputCol()))), F.array().cast("array<string>")),
        )


def resolve_algorithm(algorithm: str) -> str:
    name = (algorithm or "").lower()
    if name not in ("em", "online"):
        raise ValueError(f"unknown LDA algorithm {algorithm!r}; use 'em' or 'online'")
    return name


def lda_estimator(
    k: int = 20,
    max_iter: int = 10,
    algorithm: str = "em",
    seed: int = 1,
    n_docs: int | None = None,
    doc_concentration: list[float] | None = None,
    topic_concentration: float | None = None,
    checkpoint_interval: int = 10,
) -> LDA:
    """An ``LDA`` estimator with the service's defaults.

    Priors left unset use Spark's automatic values (50/k + 1 and 1.1 for EM,
    1/k for online).  Online training samples a fraction ``0.05 + 1/N`` of
    the documents per iteration, capped at 1, and never re-estimates the
    document prior.
    """
    algorithm = resolve_algorithm(algorithm)
    lda = LDA(
        k=k,
        maxIter=max_iter,
        optimizer=algorithm,
        seed=seed,
        featuresCol="features",
        topicDistributionCol="topicDistribution",
        checkpointInterval=checkpoint_interval,
    )
    if algorithm == "online":
        fraction = 1.0 if not n_docs else min(1.0, 0.05 + 1.0 / n_docs)
        lda.setSubsamplingRate(fraction).setOptimizeDocConcentration(False)
    if doc_concentration is not None:
        lda.setDocConcentration(doc_concentration)
    if topic_concentration is not None:
        lda.setTopicConcentration(topic_concentration)
    return lda


def vocabulary_list(vocabulary: DataFrame) -> list[str]:
    """Terms ordered by ``term_id``.

    They are collected: a model holds its vocabulary, and k weights for each term, in the memory
    of the driver and of every executor, so ``vocab_size`` bounds both.
    """
    terms = vocabulary.select("term_id", "term").toArrow().sort_by("term_id").column("term").to_pylist()
    if not terms:
        raise ValueError("the vocabulary is empty; there is nothing to model")
    return terms


def fit_topic_model(
    tokens: DataFrame,
    vocabulary: DataFrame,
    token_filter: str = "short",
    tokens_col: str = "tokens",
    **lda_params,
):
    """Fit LDA on documents whose ``tokens`` are already filtered, as is the ``vocabulary``.

    Returns ``(PipelineModel, lda_model, vectors)``: the pipeline scores a
    ``text`` column end to end; ``lda_model`` is the fitted stage (for EM it
    also has ``trainingLogLikelihood()``); ``vectors`` are the training vectors.
    """
    spark = tokens.sparkSession
    checkpoint_root(spark)
    terms = vocabulary_list(vocabulary)
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="features")
    vectors = cv.transform(tokens.withColumnRenamed(tokens_col, "tokens") if tokens_col != "tokens" else tokens)
    vectors = vectors.persist()
    n_docs = vectors.count()
    lda = lda_estimator(n_docs=n_docs, **lda_params)
    fitted = em.fit(vectors, lda, len(terms)) if lda.getOptimizer() == "em" else lda.fit(vectors)
    scorer = PipelineModel(
        stages=[
            TokenPreparer(inputCol="text", outputCol="tokens", tokenFilter=token_filter),
            cv,
            fitted,
        ]
    )
    return scorer, fitted, vectors


def model_vocabulary(spark, model: PipelineModel) -> DataFrame:
    """``term``, ``term_id`` of a scoring pipeline's vectoriser."""
    cv = next(s for s in model.stages if isinstance(s, CountVectorizerModel))
    rows = list(zip(cv.vocabulary, range(len(cv.vocabulary))))
    return spark.createDataFrame(rows, "term string, term_id int")


def lda_stage(model):
    if isinstance(model, PipelineModel):
        return model.stages[-1]
    return model


def topic_term_weights(lda_model, vocabulary: DataFrame) -> DataFrame:
    """``topic``, ``term_id``, ``term``, ``weight``: every topic's normalised term weights."""
    lda_model = lda_stage(lda_model)
    size = lda_model.vocabSize()
    topics = lda_model.describeTopics(maxTermsPerTopic=size)
    pairs = topics.select(
        F.col("topic").cast("int").alias("topic"),
        F.explode(F.arrays_zip("termIndices", "termWeights")).alias("_p"),
    ).select("topic", F.col("_p.termIndices").cast("int").alias("term_id"), F.col("_p.termWeights").alias("weight"))
    vocab = small_side(vocabulary.select("term_id", "term"))
    return pairs.join(vocab, "term_id", "left").select(
        "topic", "term_id", F.coalesce("term", F.lit(OUT_OF_VOCABULARY)).alias("term"), "weight"
    )


def describe_topics(lda_model, vocabulary: DataFrame, n: int = 10) -> DataFrame:
    """``topic``, ``rank``, ``term``, ``weight``: each topic's ``n`` heaviest terms, ties by term id.

    An index outside the vocabulary shows as ``!!!``.
    """
    lda_model = lda_stage(lda_model)
    if isinstance(lda_model, DistributedLDAModel):
        lda_model = lda_model.toLocal()  # sorts equal weights by term id
    pairs = F.arrays_zip("termIndices", "termWeights")
    rows = lda_model.describeTopics(maxTermsPerTopic=n).select("topic", F.posexplode(pairs).alias("_pos", "_t")).select(
        F.col("topic").cast("int").alias("topic"),
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_t.termIndices").cast("int").alias("term_id"),
        F.col("_t.termWeights").alias("weight"),
    )
    vocab = small_side(vocabulary.select("term_id", "term"))
    return rows.join(vocab, "term_id", "left").select(
        "topic", "rank", F.coalesce("term", F.lit(OUT_OF_VOCABULARY)).alias("term"), "weight"
    )


def topic_labels(described: DataFrame, n_terms: int = 5) -> DataFrame:
    """``id``, ``terms``: the first ``n_terms`` terms of each topic, comma-joined in rank order."""
    return (
        described.where(F.col("rank") <= n_terms)
        .groupBy("topic")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_t"))
        .select(
            F.col("topic").cast("int").alias("id"),
            F.array_join(F.transform("_t", lambda s: s["term"]), ",").alias("terms"),
        )
    )


def topic_terms_line(described: DataFrame) -> DataFrame:
    """``id``, ``terms``: ``(term,weight)`` pairs comma-joined by rank, weights in JVM rendering."""
    return (
        described.groupBy("topic")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "term", "weight"))).alias("_t"))
        .select(
            F.col("topic").cast("int").alias("id"),
            F.array_join(
                F.transform(
                    "_t",
                    lambda s: F.concat(F.lit("("), s["term"], F.lit(","), s["weight"].cast("string"), F.lit(")")),
                ),
                ",",
            ).alias("terms"),
        )
    )


def infer_topics(model: PipelineModel, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``theta``: the topic mixture of each document's text under a scoring pipeline.

    A document with no vocabulary term gets an all-zero mixture.
    """
    prepared = docs if text_col == "text" else docs.withColumnRenamed(text_col, "text")
    scored = model.transform(prepared)
    keep = [c for c in prepared.columns]
    return scored.select(*keep, vector_to_array("topicDistribution").alias("theta"))


def count_vectors(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """``docs`` (with ``text``) as the ``features`` a scoring pipeline's topic model reads."""
    vectors = PipelineModel(stages=model.stages[:-1]).transform(docs)
    return vectors.select(*docs.columns, "features")


def infer_from_vectors(lda_model, vectors: DataFrame, keep: list[str]) -> DataFrame:
    """Mixtures of already vectorised documents (``features``)."""
    scored = lda_stage(lda_model).transform(vectors)
    return scored.select(*keep, vector_to_array("topicDistribution").alias("theta"))
