"""Log probabilities of texts: a Katz backoff model over words, and a word-count baseline.

The model predicts each word of a lower-cased text, and its end, from the word
before.  Counts of up to five are discounted by Good-Turing estimates, those of
pairs seen once included.  What that frees goes to the words not seen after
a context, in proportion to their own probability, with a backoff weight per
context that makes its probabilities sum to one exactly.  All words never seen in
training count as one word.

The tables of words and pairs grow with the corpus and are never gathered in one
place: texts are joined with them.  As a text's probability is a product, it is
evaluated as if every word were backed off to, and each pair that the model
knows adds its correction.  Only entries that make up a millionth of the training
tokens or more (a million words and a million pairs at most) are looked up in the
tasks, so no key of the join is hot.

The baseline adds log10((c + 1) / (N + V + 1)) over a text's words and its end,
where c is a token's training count, N all counts and V the distinct tokens.

Edge cases: a null or empty text is its end alone; repeated rows and null ids are
scored one by one; without training documents all counts are zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.storage import written
from quire.llm.words import word_hashes
from quire.sources.catalog import table

END = 1  # stands for the end of a text, and for what comes before its first word, among the word hashes
ALONE = 0  # in the place of a pair's second word: a count of the first word itself
DISCOUNTED = 5
FREQUENT_SHARE = 1e-6
TEXTS_AT_ONCE = 300
ROWS_HELD = 2_000_000  # counts that a task holds before it passes them on


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words and ends in a row, the token before each, and each text's number of them."""
    words, sizes = word_hashes(texts)
    tokens = np.insert(words, np.cumsum(sizes), np.uint64(END))
    return tokens, np.concatenate([[np.uint64(END)], tokens[:-1]]), sizes + 1


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first ^ (second << np.uint64(1) | second >> np.uint64(63))


def _pair_key(first: str, second: str) -> Column:
    """The same key as a column."""
    return F.col(first).bitwiseXOR(F.shiftleft(second, 1).bitwiseOR(F.shiftrightunsigned(second, 63)))


def _merged(counts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Several (first, second, n) as one."""
    first, second, n = (np.concatenate(column) for column in zip(*counts))
    _, at, which = np.unique(_pair_keys(first, second), return_index=True, return_inverse=True)
    return first[at], second[at], np.bincount(which, n).astype(np.int64)


def ngram_counts(docs: DataFrame) -> DataFrame:
    """How often each word (second is 0) and each pair of neighbours occurs: first, second, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                tokens, before, _ = _tokens(texts[i : i + TEXTS_AT_ONCE])
                once = np.ones(len(tokens), np.int64)
                held.append(_merged([(tokens, np.full(len(tokens), ALONE, np.uint64), once), (before, tokens, once)]))
                if sum(len(first) for first, _, _ in held) > ROWS_HELD:
                    held = [_merged(held)]
                    if len(held[0][0]) > ROWS_HELD // 2:
                        yield rows(held.pop())
        if held:
            yield rows(_merged(held))

    def rows(counts: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in counts], names=["first", "second", "n"])

    found = docs.select(docs["text"]).mapInArrow(run, "first long, second long, n long")
    return found.groupBy("first", "second").agg(F.sum("n").alias("n"))


def _discounted(counts: DataFrame) -> Column:
    """Good-Turing's count for ``n``, from how many entries occur once, twice, and so on."""
    found = dict(counts.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect())
    value = F.col("n").cast("double")
    for r in range(1, DISCOUNTED + 1):
        estimate = (r + 1) * found.get(r + 1, 0) / found.get(r, 1)
        if 0 < estimate < r:
            value = F.when(F.col("n") == r, estimate).otherwise(value)
    return value


def backoff_tables(counts: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """The model from ``ngram_counts``: words, pairs, and the probability of an unknown word.

    ``words`` has word, n, p and the backoff ``weight`` of the word as a context; ``pairs``
    has first, second, n, p (of the second word after the first) and p_alone (of the second word).
    """
    alone = counts.where(F.col("second") == ALONE).select(F.col("first").alias("word"), "n")
    total = alone.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Divided by one more than the count, here and below, so that something is left for what is unseen.
    words = written(alone.withColumn("p", _discounted(alone) / (total + 1)), "backoff-words")
    unknown = 1 - (words.agg(F.sum("p")).first()[0] or 0.0)

    together = counts.where(F.col("second") != ALONE)
    second = words.select(F.col("word").alias("second"), F.col("p").alias("p_alone"))
    held = written(together.withColumn("held", _discounted(together)).join(second, "second"), "backoff-pairs")
    sums = held.groupBy(F.col("first").alias("word")).agg(F.sum("held").alias("held"), F.sum("p_alone").alias("below"))
    weight = F.coalesce((1 - F.col("held") / (F.col("n") + 1)) / (1 - F.col("below")), F.lit(1.0))
    words = written(words.join(sums, "word", "left").select("word", "n", "p", weight.alias("weight")), "backoff-words")
    first = words.select(F.col("word").alias("first"), (F.col("n") + 1).alias("all"), "weight")
    pairs = held.join(first, "first").select(
        "first", "second", "n", (F.col("held") / F.col("all")).alias("p"), "p_alone", "weight"
    )
    return words, pairs, unknown


def _terms(words: DataFrame, pairs: DataFrame, unknown: float) -> DataFrame:
    """What each known word and pair adds to a text's scores: key, n, known, logs, gain."""
    of_words = words.select(
        F.col("word").alias("key"), "n", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("logs"),
        F.log10(F.col("p") * F.col("weight") / unknown).alias("gain"),
    )
    of_pairs = pairs.select(
        _pair_key("first", "second").alias("key"), "n", F.lit(0).alias("known"), F.lit(0.0).alias("logs"),
        F.log10(F.col("p") / (F.col("p_alone") * F.col("weight"))).alias("gain"),
    )
    return of_words.unionByName(of_pairs)


def score_texts(
    docs: DataFrame, training: DataFrame, *keep: Column, frequent_share: float = FREQUENT_SHARE
) -> DataFrame:
    """The columns ``keep`` of every document with n_tokens, n_known, train_tokens, base_score and score."""
    words, pairs, unknown = backoff_tables(written(ngram_counts(training), "ngram-counts"))
    n_all, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    terms = written(_terms(words, pairs, unknown), "backoff-terms")
    is_frequent = F.col("n") >= frequent_share * n_all
    often = terms.where(is_frequent).toArrow().sort_by("key")
    frequent, known, logs, gain = (
        np.append(often.column(name).to_numpy(), 0) for name in ("key", "known", "logs", "gain")
    )

    chosen = docs.select(F.struct(*keep).alias("kept"), docs["text"])
    names = ["n_tokens", "n_known", "logs", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                tokens, before, sizes = _tokens(part.column(1).to_pylist())
                keys = np.concatenate([tokens, _pair_keys(before, tokens)]).view(np.int64)
                of = np.tile(np.repeat(np.arange(len(sizes)), sizes), 2)
                at = np.searchsorted(frequent[:-1], keys)
                found = (frequent[at] == keys) & (at < len(frequent) - 1)
                total = lambda values: np.bincount(of[found], values[at[found]], len(sizes)).astype(float)
                sums = [sizes, total(known).astype(np.int64), total(logs), total(gain) + sizes * np.log10(unknown)]
                text = pa.StructArray.from_arrays([part.column(0), *map(pa.array, sums)], names=["kept", *names])
                rows = row + np.arange(len(sizes))
                # A text's own row has a key that no word has, spread like any other.
                yield pa.RecordBatch.from_arrays([pa.array(-1 - rows), pa.array(rows), text], names=["key", "row", "text"])
                rest = [pa.array(keys[~found]), pa.array(rows[of[~found]]), pa.nulls(int((~found).sum()), text.type)]
                yield pa.RecordBatch.from_arrays(rest, names=["key", "row", "text"])
                row += len(sizes)

    kind = chosen.schema["kept"].dataType.simpleString()
    text = f"struct<kept:{kind},n_tokens:bigint,n_known:bigint,logs:double,score:double>"
    looked_up = chosen.mapInArrow(run, f"key long, row long, text {text}").join(
        terms.where(~is_frequent).drop("n"), "key", "left"
    )
    # Field by field, as single values are summed up in a hash table and whole structs would be sorted.
    own = [F.first(F.col("text.kept")[c], ignorenulls=True).alias(c) for c in chosen.schema["kept"].dataType.names]
    both = lambda name, other: F.sum(F.coalesce(F.col(f"text.{name}"), F.col(other))).alias(name)
    sums = looked_up.where("text is not null or known is not null").groupBy("row").agg(
        *own, F.max("text.n_tokens").alias("n_tokens"), both("n_known", "known"),
        F.lit(n_all).cast("bigint").alias("train_tokens"), both("logs", "logs"), both("score", "gain"),
    )
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(n_all + n_distinct + 1)))
    return sums.withColumn("logs", base).withColumnRenamed("logs", "base_score").drop("row")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Documents whose id hashes to remainder 2 of 7 are held out: nothing is learned from them.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(docs, docs.where(~held_out), docs["doc_id"], held_out.alias("held_out"))
