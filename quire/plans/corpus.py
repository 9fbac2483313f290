"""Jobs over segmented corpus lines: reading, tokens, vocabulary, count vectors.

Each job takes the session and the folder holding the tables (one
``NAME.parquet`` per table) and returns a DataFrame.

* ``train_lines``: unkeyed training corpus lines (``path``, ``line_no``, ``line``);
* ``corpus_lines``: keyed archive corpus lines ``id,word word ...``;
* ``stopword_lines``: the stop-word file; ``vocab_lines``: a saved vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.operators import features
from quire.operators.indexing import index_by_order
from quire.sinks.files import write_quarantine
from quire.sources import text as src
from quire.sources.catalog import table
from quire.runtime import scratch_path

DEFAULT_VOCAB_SIZE = 10_000


def stopwords(spark: SparkSession, root: str) -> DataFrame:
    return src.read_stopwords(table(spark, root, "stopword_lines"))


def training_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "train_lines")


def training_documents(spark: SparkSession, root: str, paths: list[str] | str | None = None) -> DataFrame:
    """Training lines numbered from 0 in (path, line_no) order: ``doc_id``, ``path``, ``line_no``, ``line``.

    They come from ``train_lines`` or, if given, from the text files at ``paths``.
    """
    lines = src.read_corpus_files(spark, paths).withColumnRenamed("text", "line") if paths else training_lines(spark, root)
    numbered = index_by_order(lines, ["path", "line_no"], "doc_id")
    return numbered.select("doc_id", "path", "line_no", "line")


def training_tokens(
    spark: SparkSession, root: str, token_filter: str = "short", numbered: bool = False
) -> DataFrame:
    """Filtered, stop-word-free tokens of every training line."""
    docs = training_documents(spark, root) if numbered else training_lines(spark, root)
    return features.document_tokens(docs, "line", stopwords(spark, root), token_filter)


def keyed_corpus(spark: SparkSession, root: str) -> DataFrame:
    return src.parse_keyed_lines(table(spark, root, "corpus_lines"))


def saved_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return src.read_vocabulary(table(spark, root, "vocab_lines"))


# ---------------------------------------------------------------- readers


def read_training_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every training line with its file path and position, text exactly as stored."""
    return src.read_corpus(training_lines(spark, root))


def read_keyed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed keyed lines: ``path``, ``line_no``, ``doc_id``, ``text``."""
    return keyed_corpus(spark, root)


def rejected_corpus_lines(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Keyed lines that cannot be read, with the reason, written to a quarantine table."""
    rejected = src.rejected_keyed_lines(table(spark, root, "corpus_lines"))
    target = quarantine_dir or scratch_path(spark, "quarantine")
    return write_quarantine(rejected, target)


def read_stopword_set(spark: SparkSession, root: str) -> DataFrame:
    return stopwords(spark, root)


def read_saved_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return saved_vocabulary(spark, root)


# ---------------------------------------------------------------- tokens


def tokenize_training_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = training_lines(spark, root)
    return lines.select("path", "line_no", T.tokenize(F.col("line")).alias("tokens"))


def short_token_filtered(spark: SparkSession, root: str) -> DataFrame:
    lines = training_lines(spark, root)
    return lines.select("path", "line_no", T.filter_short_tokens(T.tokenize(F.col("line"))).alias("tokens"))


def byte_length_filtered(spark: SparkSession, root: str) -> DataFrame:
    lines = training_lines(spark, root)
    return lines.select("path", "line_no", T.filter_tokens_by_bytes(T.tokenize(F.col("line"))).alias("tokens"))


def stopword_filtered(spark: SparkSession, root: str) -> DataFrame:
    return training_tokens(spark, root).select("path", "line_no", "tokens")


def training_term_counts(spark: SparkSession, root: str) -> DataFrame:
    return features.term_counts(training_tokens(spark, root))


def training_vocabulary(spark: SparkSession, root: str, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    counts = features.term_counts(training_tokens(spark, root))
    return features.build_vocabulary(counts, vocab_size).select("term", "term_id")


def number_training_documents(spark: SparkSession, root: str) -> DataFrame:
    return training_documents(spark, root)


# ---------------------------------------------------------------- vectors


def vectorize_archive_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Long-form count vectors of keyed corpus lines against the saved vocabulary."""
    docs = keyed_corpus(spark, root)
    tokens = features.document_tokens(docs, "text", stopwords(spark, root), "short")
    return features.vectorize_long(tokens, saved_vocabulary(spark, root), ["path", "line_no", "doc_id"])


def fit_vectorize_training(spark: SparkSession, root: str, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Vocabulary built from the training corpus and its long-form vectors with the term."""
    tokens = training_tokens(spark, root, numbered=True)
    vocab = features.build_vocabulary(features.term_counts(tokens), vocab_size)
    return features.vectorize_long(tokens, vocab, ["doc_id"], with_term=True).select(
        "doc_id", "term_id", "term", "tf"
    )


def training_corpus_summary(spark: SparkSession, root: str, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    tokens = training_tokens(spark, root)
    counts = features.term_counts(tokens)
    vocab = features.build_vocabulary(counts, vocab_size)
    return features.corpus_summary(training_lines(spark, root), counts, vocab)
