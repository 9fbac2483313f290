"""Tokens, term counts, vocabularies and count vectors.

Term counting is an explode plus a partial/final hash aggregate, so even a
term that makes up a third of all tokens is combined map-side before the
shuffle.  Vocabularies are bounded by ``vocab_size``; the bounded ones are
chosen with a top-k (``TakeOrderedAndProject``), the unbounded one (-1) is
numbered in parallel.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.functions import text as T
from quire.operators.indexing import index_by_order
from quire.runtime import fits, freeze, small_side, spread

# Stop-word lists up to this size are sent to the tasks as a hash set;
# larger ones are joined with the exploded tokens.
STOPWORDS_MAX_BYTES = 16 << 20

TOKEN_FILTERS = {
    "short": T.filter_short_tokens,
    "bytes": T.filter_tokens_by_bytes,
}


def remove_stopwords(df: DataFrame, stopwords: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Drop tokens equal (case-sensitively, code point by code point) to a stop word.

    Order and repeats of the remaining tokens are kept.
    """
    if fits(stopwords.select("word"), STOPWORDS_MAX_BYTES):
        words = [r.word for r in stopwords.select("word").collect()]
        remover = StopWordsRemover(
            inputCol=tokens_col, outputCol="_kept", stopWords=words, caseSensitive=True
        )
        cols = [F.col("_kept").alias(c) if c == tokens_col else F.col(c) for c in df.columns]
        return remover.transform(df).select(*cols)
    return _remove_stopwords_by_join(df, stopwords, tokens_col)


def _remove_stopwords_by_join(df: DataFrame, stopwords: DataFrame, tokens_col: str) -> DataFrame:
    # Stored, as both sides of the last join must see the same numbers.
    keyed = freeze(df.withColumn("_row", F.monotonically_increasing_id()))
    exploded = keyed.select("_row", F.posexplode(tokens_col).alias("_pos", "_tok"))
    kept = exploded.join(stopwords.select(F.col("word").alias("_tok")), "_tok", "left_anti")
    regrouped = kept.groupBy("_row").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_pos", "_tok"))), lambda s: s["_tok"]
        ).alias("_kept")
    )
    cols = [
        F.coalesce(F.col("_kept"), F.array().cast("array<string>")).alias(c) if c == tokens_col else F.col(c)
        for c in df.columns
    ]
    return keyed.join(regrouped, "_row", "left").select(*cols)


def document_tokens(
    df: DataFrame,
    text_col: str,
    stopwords: DataFrame | None,
    token_filter: str = "short",
    tokens_col: str = "tokens",
) -> DataFrame:
    """Tokenise ``text_col``, keep tokens passing the length filter, remove stop words."""
    keep = TOKEN_FILTERS[token_filter]
    tokens = F.coalesce(keep(T.tokenize(F.col(text_col))), F.array().cast("array<string>"))
    out = spread(df).withColumn(tokens_col, tokens)
    if stopwords is not None:
        out = remove_stopwords(out, stopwords, tokens_col)
    return out


def term_counts(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``term``, ``term_count``: total occurrences of each distinct token."""
    return (
        tokens.select(F.explode(tokens_col).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("term_count"))
    )


def build_vocabulary(counts: DataFrame, vocab_size: int = 10_000) -> DataFrame:
    """The ``vocab_size`` most frequent terms (-1 keeps all), ties by term, ``term_id`` from 0.

    Returns ``term``, ``term_id``, ``term_count``.
    """
    order = [F.desc("term_count"), F.asc("term")]
    if vocab_size is None or vocab_size < 0:
        return index_by_order(counts, order, "term_id").select(
            "term", F.col("term_id").cast("int"), "term_count"
        )
    top = counts.orderBy(*order).limit(vocab_size)
    # At most vocab_size rows: numbering them in one task is bounded work.
    rank = F.row_number().over(Window.orderBy(*order)) - 1
    return top.select("term", rank.cast("int").alias("term_id"), "term_count")


def vectorize_long(
    tokens: DataFrame,
    vocabulary: DataFrame,
    key_cols: list[str],
    tokens_col: str = "tokens",
    with_term: bool = False,
) -> DataFrame:
    """Count vectors in long form: one row per document and known term with its ``tf``.

    Unknown tokens are dropped; documents without a known token have no rows.
    """
    vocab = vocabulary.select("term", "term_id")
    exploded = tokens.select(*key_cols, F.explode(tokens_col).alias("term"))
    joined = exploded.join(small_side(vocab), "term")
    group = [*key_cols, "term_id"] + (["term"] if with_term else [])
    return joined.groupBy(*group).agg(F.count(F.lit(1)).alias("tf"))


def corpus_summary(docs: DataFrame, counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One row: ``n_docs``, ``n_terms``, ``vocab_size``, ``n_tokens`` (in-vocabulary occurrences)."""
    in_vocab = counts.join(vocabulary.select("term", F.lit(1).alias("_kept")), "term", "left")
    term_stats = in_vocab.select(
        F.lit(0).cast("bigint").alias("docs"),
        F.lit(1).cast("bigint").alias("terms"),
        F.col("_kept").cast("bigint").alias("kept"),
        F.when(F.col("_kept").isNotNull(), F.col("term_count")).cast("bigint").alias("tokens"),
    )
    doc_stats = docs.select(
        F.lit(1).cast("bigint").alias("docs"),
        F.lit(0).cast("bigint").alias("terms"),
        F.lit(None).cast("bigint").alias("kept"),
        F.lit(None).cast("bigint").alias("tokens"),
    )
    return term_stats.unionByName(doc_stats).agg(
        F.sum("docs").alias("n_docs"),
        F.sum("terms").alias("n_terms"),
        F.coalesce(F.sum("kept"), F.lit(0)).cast("bigint").alias("vocab_size"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("n_tokens"),
    )
