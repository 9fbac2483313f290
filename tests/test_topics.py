"""Topic models: planted topics are recovered, mixtures are proper, saved models score the same."""

from __future__ import annotations

import tempfile
import tracemalloc

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import DistributedLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from quire.operators import em, features
from quire.operators import topics as TM


def _planted(spark):
    rows = []
    for i in range(40):
        words = "aa bb cc" if i % 2 else "xx yy zz"
        rows.append((i, " ".join([words] * 10)))
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("algorithm", ["em", "online"])
def test_planted_topics_are_recovered(spark, algorithm):
    docs = _planted(spark)
    tokens = features.document_tokens(docs, "text", None)
    vocab = features.build_vocabulary(features.term_counts(tokens), 100)
    params = dict(k=2, max_iter=20, algorithm=algorithm, seed=1, doc_concentration=[1.1])
    scorer, lda, vectors = TM.fit_topic_model(tokens.select("doc_id", "tokens"), vocab, **params)
    described = TM.describe_topics(lda, vocab, 3).collect()
    groups = {}
    for r in described:
        groups.setdefault(r.topic, set()).add(r.term)
    assert sorted(map(sorted, groups.values())) == [["aa", "bb", "cc"], ["xx", "yy", "zz"]]

    weights = TM.topic_term_weights(lda, vocab)
    sums = weights.groupBy("topic").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
    assert weights.count() == 2 * 6

    path = tempfile.mkdtemp(prefix="model-") + "/m"
    scorer.write().save(path)
    reloaded = PipelineModel.load(path)
    test_docs = spark.createDataFrame(
        [(1, " ".join(["aa bb cc"] * 10)), (2, " ".join(["xx yy zz"] * 10)), (3, "qq rr")], "doc_id long, text string"
    )
    first = {r.doc_id: r.theta for r in TM.infer_topics(scorer, test_docs).collect()}
    again = {r.doc_id: r.theta for r in TM.infer_topics(reloaded, test_docs).collect()}
    for doc_id in first:
        assert all(abs(a - b) < 1e-12 for a, b in zip(first[doc_id], again[doc_id]))
    assert max(first[1]) > 0.9 and max(first[2]) > 0.9
    assert abs(sum(first[1]) - 1.0) < 1e-9
    assert first[3] == [0.0, 0.0]


def test_expectation_maximisation_gives_the_model_of_sparks_graph_solver(spark):
    rows = [(i, " ".join(f"w{i * j % 23}" for j in range(i % 9))) for i in range(60)]  # some without words
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3, "doc_id")
    tokens = features.document_tokens(docs, "text", None)
    vocab = features.build_vocabulary(features.term_counts(tokens), 15)
    params = dict(k=3, max_iter=6, seed=5, checkpoint_interval=2)
    _, found, vectors = TM.fit_topic_model(tokens.select("doc_id", "tokens"), vocab, **params)
    assert not isinstance(found, DistributedLDAModel)
    expected = TM.lda_estimator(**params).fit(vectors)
    assert np.allclose(found.topicsMatrix().toArray(), expected.topicsMatrix().toArray(), rtol=1e-9)
    assert found.trainingLogLikelihood() == pytest.approx(expected.trainingLogLikelihood(), rel=1e-9)
    theta = lambda model: [r.theta for r in TM.infer_from_vectors(model, vectors, ["doc_id"]).orderBy("doc_id").collect()]
    assert np.allclose(theta(found), theta(expected.toLocal()), atol=1e-9)


def test_estimator_settings():
    online = TM.lda_estimator(algorithm="ONLINE", n_docs=10)
    assert online.getOptimizer() == "online"
    assert abs(online.getSubsamplingRate() - 0.15) < 1e-12
    assert online.getOptimizeDocConcentration() is False
    assert TM.lda_estimator(algorithm="online", n_docs=1).getSubsamplingRate() == 1.0
    with pytest.raises(ValueError):
        TM.lda_estimator(algorithm="gibbs")


def test_random_numbers_are_those_of_java_in_little_memory(spark):
    java = spark._jvm.java.util.Random(5)
    numbers = em.JavaRandom(5)
    assert numbers.doubles(3).tolist() + numbers.doubles(2).tolist() == [java.nextDouble() for _ in range(5)]
    tracemalloc.start()
    numbers.doubles(1_000_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20


def test_count_vectors_stay_sparse(spark):
    vectoriser = CountVectorizerModel.from_vocabulary([f"w{i}" for i in range(1000)], inputCol="tokens", outputCol="features")
    model = PipelineModel(stages=[TM.TokenPreparer(outputCol="tokens"), vectoriser, None])
    (row,) = TM.count_vectors(model, spark.createDataFrame([("w7 w7 w9",)], "text string")).collect()
    assert row.asDict() == {"text": "w7 w7 w9", "features": SparseVector(1000, {7: 2.0, 9: 1.0})}
