"""Expectation maximisation for topic models, over blocks of documents.

Each iteration shares every occurrence of a term among the topics, in proportion to what the
document and the term have of each, and adds these shares up again by document and by term.
The counts by document stay with the documents, in blocks spread over the cluster; those by term
(k numbers for every vocabulary term, like the model itself) are summed up and sent to the tasks.

Spark ML's "em" optimizer computes the same on a graph with an edge for every term of every
document, which it rebuilds and sorts in each iteration.  Both begin with the same
random numbers, so a seed gives the same model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame

# Entries (terms of documents) in a block, unless one document has more.
BLOCK_ENTRIES = 500_000
RANDOM_AT_ONCE = 2_000_000
RANDOM_STEPS = 1 << 15  # few enough for a processor's cache
GAMMA_SHAPE = 100.0  # Spark's value for scoring


class EMTopicModel(LocalLDAModel):
    """A model for scoring that also knows how likely it makes its training documents."""

    log_likelihood: float

    def trainingLogLikelihood(self) -> float:
        return self.log_likelihood


class JavaRandom:
    """The numbers of ``java.util.Random``, many at a time."""

    FACTOR, STEP, MASK = np.uint64(0x5DEECE66D), np.uint64(0xB), np.uint64((1 << 48) - 1)

    def __init__(self, seed: int):
        self.state = (np.uint64(seed % (1 << 64)) ^ self.FACTOR) & self.MASK
        # What 1, 2, ... steps make of a state: it times a power, plus a sum.
        self.powers = np.cumprod(np.full(2 * RANDOM_STEPS, self.FACTOR))
        self.sums = np.cumsum(np.append(np.uint64(1), self.powers[:-1])) * self.STEP

    def doubles(self, n: int) -> np.ndarray:
        out = np.empty(n)
        for start in range(0, n, RANDOM_STEPS):
            some = out[start : start + RANDOM_STEPS]
            states = (self.powers[: 2 * len(some)] * self.state + self.sums[: 2 * len(some)]) & self.MASK
            self.state = states[-1]
            high, low = states[::2] >> np.uint64(22), states[1::2] >> np.uint64(21)
            np.multiply((high << np.uint64(27)) + low, 2.0**-53, out=some)
        return out


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sparse vectors as blocks: the number of entries of each document, and all terms and counts in a row."""
    for batch in batches:
        vectors = batch.column(0)
        sizes = vectors.field("indices").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        cuts = [0, *(np.flatnonzero(np.diff(ends // BLOCK_ENTRIES)) + 1), len(sizes)]
        for start, stop in zip(cuts, cuts[1:]):
            some = vectors.slice(start, stop - start)
            columns = [
                sizes[start:stop].astype(np.int32),
                some.field("indices").flatten().to_numpy(zero_copy_only=False).astype(np.int32),
                some.field("values").flatten().to_numpy(zero_copy_only=False).astype(np.float64),
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([c.tobytes()], pa.binary()) for c in columns], names=["sizes", "terms", "counts"]
            )


def _begin(k: int, n_terms: int, seed: int):
    """Shares every entry at random.  Yields blocks with their topic counts, then the counts by term."""

    def run(partition: int, rows: Iterator) -> Iterator[tuple]:
        random, by_term = JavaRandom(partition + seed), np.zeros((k, n_terms))
        for row in rows:
            sizes, terms = np.frombuffer(row.sizes, np.int32), np.frombuffer(row.terms, np.int32)
            counts = np.frombuffer(row.counts)
            of, by_document = np.repeat(np.arange(len(sizes)), sizes), np.zeros((k, len(sizes)))
            at_once = max(1, RANDOM_AT_ONCE // k)
            for i in range(0, len(terms), at_once):
                some = slice(i, i + at_once)
                shares = random.doubles(len(terms[some]) * k).reshape(-1, k)
                shares *= (counts[some] / shares.sum(axis=1))[:, None]
                for topic in range(k):
                    by_document[topic] += np.bincount(of[some], shares[:, topic], len(sizes))
                    by_term[topic] += np.bincount(terms[some], shares[:, topic], n_terms)
            yield (sizes, terms, counts), by_document
        yield None, by_term

    return run


def _likelihoods(terms: np.ndarray, of: np.ndarray, in_terms: np.ndarray, in_documents: np.ndarray) -> np.ndarray:
    """For every entry, the sum over topics of its term's and its document's factors."""
    total = np.zeros(len(terms))
    for term, document in zip(in_terms, in_documents):
        total += term[terms] * document[of]
    return total


def _iterate(factors, prior: float):
    """One iteration over blocks, in the form of ``_begin``; ``factors`` are the broadcast weights of terms."""

    def run(state: Iterator[tuple]) -> Iterator[tuple]:
        in_terms = factors.value
        by_term = np.zeros_like(in_terms)
        for block, by_document in state:
            if block is None:
                continue
            sizes, terms, counts = block
            of, in_documents = np.repeat(np.arange(len(sizes)), sizes), by_document + prior
            scale = counts / _likelihoods(terms, of, in_terms, in_documents)
            shared = np.empty_like(by_document)
            for topic, (term, document) in enumerate(zip(in_terms, in_documents)):
                shares = term[terms] * document[of] * scale
                shared[topic] = np.bincount(of, shares, len(sizes))
                by_term[topic] += np.bincount(terms, shares, len(term))
            yield block, shared
        yield None, by_term

    return run


def _log_likelihood(factors, prior: float):
    def run(state: Iterator[tuple]) -> Iterator[float]:
        for block, by_document in state:
            if block is not None:
                sizes, terms, counts = block
                mixtures = (by_document + prior) / (by_document + prior).sum(axis=0)
                of = np.repeat(np.arange(len(sizes)), sizes)
                yield float(counts @ np.log(_likelihoods(terms, of, factors.value, mixtures)))

    return run


def _kept_sums(state: RDD) -> np.ndarray:
    """Computes and keeps ``state``; returns its counts by term, summed over all partitions."""
    state.persist(StorageLevel.MEMORY_AND_DISK)
    return state.filter(lambda item: item[0] is None).map(lambda item: item[1]).treeReduce(np.add)


def fit(vectors: DataFrame, lda: LDA, n_terms: int) -> EMTopicModel:
    """The topic model of ``vectors`` (sparse ``features`` over ``n_terms`` terms) with the settings of ``lda``."""
    sc, k, seed = vectors.sparkSession.sparkContext, lda.getK(), lda.getSeed()
    given = lda.getDocConcentration() if lda.isDefined("docConcentration") else []
    alpha = given[0] if given and given[0] != -1 else 50.0 / k + 1
    eta = lda.getTopicConcentration() if lda.isDefined("topicConcentration") else -1
    eta = 1.1 if eta == -1 else eta
    if len(set(given)) > 1 or alpha <= 1 or eta <= 1:
        raise ValueError("expectation maximisation needs equal document priors, and priors above 1")

    blocks = vectors.select(lda.getFeaturesCol()).mapInArrow(_packed, "sizes binary, terms binary, counts binary").rdd
    state = blocks.mapPartitionsWithIndex(_begin(k, n_terms, seed))
    by_term = _kept_sums(state)

    def factors():
        smoothed = by_term + (eta - 1)
        return sc.broadcast(smoothed / smoothed.sum(axis=1, keepdims=True))

    for i in range(1, lda.getMaxIter() + 1):
        before, state = state, state.mapPartitions(_iterate(factors(), alpha - 1))
        if lda.getCheckpointInterval() > 0 and i % lda.getCheckpointInterval() == 0:
            state.checkpoint()
        by_term = _kept_sums(state)
        before.unpersist()
    log_likelihood = state.mapPartitions(_log_likelihood(factors(), alpha - 1)).sum()
    state.unpersist()

    # Spark's estimators make their models in the same way; there is no other for given topics.
    clustering = sc._jvm.org.apache.spark
    topics = _py2java(sc, DenseMatrix(n_terms, k, by_term.ravel()))
    inner = clustering.mllib.clustering.LocalLDAModel(topics, _py2java(sc, Vectors.dense([alpha] * k)), eta, GAMMA_SHAPE)
    outer = clustering.ml.clustering.LocalLDAModel(lda.uid, n_terms, inner.setSeed(seed), vectors.sparkSession._jsparkSession)
    model = lda._copyValues(EMTopicModel(outer))
    model._transfer_params_to_java()
    model.log_likelihood = log_likelihood
    return model
