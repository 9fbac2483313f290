"""What a vocabulary and a stop-word list miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.runtime import freeze, small_side

SMALLEST_DEVIATION = 1e-9


def even_words(docs: DataFrame, max_deviation: float = 0.4, tokens_col: str = "tokens") -> DataFrame:
    """Words spread over documents like the text itself: ``word``, ``occurrences``, ``documents``, ``deviation``.

    The deviation is half the summed difference between a document's share of the word and
    its share of all tokens.  Documents without the word count with their whole share, so a
    word can only pass if those with it hold most of the text.  Few words do (at most a
    document's distinct words, on average, over that share), and only these are broadcast
    and looked at document by document.
    """
    tokens = F.col(tokens_col)
    sized = freeze(docs.where(F.size(tokens) > 0).select(F.monotonically_increasing_id().alias("doc"), tokens.alias("tokens"), F.size(tokens).alias("size")))
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    share = F.col("size") / F.lit(float(max(total, 1)))
    covered = sized.select("size", F.explode(F.array_distinct("tokens")).alias("word")).groupBy("word").agg(F.sum("size").alias("covered"))
    wide = covered.where(F.col("covered") >= (1 - max_deviation - SMALLEST_DEVIATION) * total).select("word")
    hits = sized.select("doc", share.alias("share"), F.explode("tokens").alias("word")).join(F.broadcast(wide), "word")
    counts = freeze(hits.groupBy("word", "doc", "share").agg(F.count(F.lit(1)).alias("n")))
    sums = counts.groupBy("word").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("documents"))
    apart = F.sum(F.abs(F.col("n") / F.col("occurrences") - F.col("share"))) + 1 - F.sum("share")
    found = counts.join(F.broadcast(sums), "word").groupBy("word", "occurrences", "documents").agg((apart / 2).alias("deviation"))
    value = F.when(F.col("deviation") < SMALLEST_DEVIATION, 0.0).otherwise(F.col("deviation"))
    return found.where(F.col("deviation") <= max_deviation + SMALLEST_DEVIATION).withColumn("deviation", value)


def monthly_coverage(docs: DataFrame, vocabulary: DataFrame, n_missing: int = 10) -> DataFrame:
    """How much of each month's ``tokens`` a vocabulary (``term``) knows, and its most frequent unknown words.

    ``docs`` has ``articleid``, ``month``, ``tokens``.  Returns ``month``, ``articles``,
    ``unscorable`` (without a known word), ``tokens``, ``known_tokens``, ``share``, ``missing_words``.
    """
    docs = freeze(docs)
    known = small_side(vocabulary.select(F.col("term").alias("word"), F.lit(True).alias("known")).distinct())
    words = docs.select("articleid", "month", F.explode("tokens").alias("word")).join(known, "word", "left")
    scorable = words.where("known").select("articleid", "month").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("scorable"))
    counts = words.groupBy("month", "word", "known").agg(F.count(F.lit(1)).alias("n"))
    tokens = counts.groupBy("month").agg(F.sum("n").alias("tokens"), F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("known_tokens"))
    by_count = Window.partitionBy("month").orderBy(F.desc("n"), "word")
    top = counts.where("known is null").withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= n_missing)
    missing = top.groupBy("month").agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("missing"))
    months = docs.groupBy("month").agg(F.count(F.lit(1)).alias("articles"))
    joined = months.join(scorable, "month", "left").join(tokens, "month", "left").join(missing, "month", "left")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return joined.select(
        "month", "articles", (F.col("articles") - number("scorable")).alias("unscorable"),
        number("tokens").alias("tokens"), number("known_tokens").alias("known_tokens"),
        (F.col("known_tokens") / F.col("tokens")).alias("share"),
        F.coalesce(F.col("missing.word"), F.array().cast("array<string>")).alias("missing_words"),
    )
