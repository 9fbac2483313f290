"""Quality rules with risk-controlled cutoffs, in DataFrame functions only.

Every document gets five counts in one pass over its text.  Two fixed rules
reject documents that are too short or mostly repetition.  Further rules
compare a ratio with a cutoff, and the cutoffs are chosen, not guessed: on
labelled documents, an exact binomial test asks whether the share of good
documents that a set of cutoffs would reject is certainly below the allowed risk.
The sets form one fixed sequence from mild to strict, each one cutoff stricter
than the last, and testing stops at the first failure (fixed-sequence testing), so
a stratum spends its level once and the whole risk is there for all rules
together.  The level is divided by the number of strata (Bonferroni).  What is
milder than a proven set rejects no more, so each rule then takes the best of its
proven cutoffs, and is off where none singles out bad documents.

A stratum with too few good documents to prove anything is pooled with the others
of its kind, and these with the next larger stratum if they are still too few.
The risk then holds for the good documents of the pool as a whole.

Edge cases: a null or empty text has no words and fails the length rule; a
null stratum is a stratum of its own; labels without a document, or documents
without a label, do not take part in the calibration; to a stratum without labels
only the fixed rules apply.  Repeated rows are judged alike.  Other columns of the
documents are never touched.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.llm.storage import written
from quire.sources.catalog import table

BLANK = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Ratios in which junk differs from prose, as functions of the counts ``m``, each with its
# candidate cutoffs from mild to strict; a document above the chosen cutoff is rejected.
RULES: dict[str, tuple[Callable[[Column], Column], list[float]]] = {
    "long_words": (lambda m: m["word_chars"] / F.greatest(m["n_words"], F.lit(1)), [20.0, 15.0, 12.0, 10.0, 8.0, 7.0]),
    "short_words": (lambda m: m["n_words"] / F.greatest(m["word_chars"], F.lit(1)), [0.7, 0.5, 0.4, 0.35, 0.3, 0.25]),
    "symbols": (lambda m: m["n_symbols"] / F.greatest(m["n_words"], F.lit(1)), [1.0, 0.5, 0.2, 0.1, 0.05]),
    "repeated_lines": (lambda m: m["n_dup_lines"] / F.greatest(m["n_words"], F.lit(1)), [0.1, 0.05, 0.02, 0.01]),
    "repeated_words": (lambda m: m["n_repeat_words"] / F.greatest(m["n_words"], F.lit(1)), [0.4, 0.3, 0.2, 0.1]),
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice, each counted once."""
    windows = F.when(
        F.size(words) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def twins(sorted_: Column, same: Callable[[Column, Column], Column]) -> Column:
        """The elements that equal a neighbour."""
        like = lambda x, j: F.coalesce(same(x, F.get(sorted_, j)), F.lit(False))
        return F.filter(sorted_, lambda x, j: like(x, j - 1) | like(x, j + 1))

    def candidates(hashes: Column) -> Column:
        """Places of windows whose hash, cut to make room for the place in one number, is not alone."""
        place = F.lit(2**24 - 1).cast("bigint")
        numbers = F.transform(hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(place)).bitwiseOR(i.cast("bigint")))
        same = lambda x, y: x.bitwiseXOR(y).between(-(2**24), 2**24 - 1)
        return F.transform(_let(F.sort_array(numbers), lambda s: twins(s, same)), lambda x: x.bitwiseAND(place).cast("int"))

    def width(starts: Column) -> Column:
        reach = F.transform(starts, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - p, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda a, x: a + x)

    def covered(hashes: Column) -> Column:
        # A text too long for its places to fit takes all its windows as candidates.
        places = F.when(F.size(hashes) < 2**24, candidates(hashes)).otherwise(F.sequence(F.lit(0), F.size(hashes) - 1))
        placed = F.sort_array(F.transform(places, lambda i: F.struct(F.get(hashes, i).alias("h"), i.alias("i"))))
        exact = _let(placed, lambda s: twins(s, lambda x, y: x["h"] == y["h"]))
        found = _let(F.sort_array(F.transform(exact, lambda x: x["i"])), width)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(found)

    return _let(windows, covered)


def text_counts(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, BLANK + "+"), "")
    word_counts = _let(
        words,
        lambda w: F.struct(F.size(w).cast("bigint").alias("n"), _repeated_words(w).cast("bigint").alias("repeated")),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    dup_lines = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    found = F.struct(
        word_counts.alias("words"),
        (F.length(text) - F.regexp_count(text, F.lit(BLANK))).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        dup_lines.cast("bigint").alias("n_dup_lines"),
    )
    return _let(
        found,
        lambda x: F.struct(
            x["words"]["n"].alias("n_words"),
            x["word_chars"].alias("word_chars"),
            x["n_symbols"].alias("n_symbols"),
            x["n_dup_lines"].alias("n_dup_lines"),
            x["words"]["repeated"].alias("n_repeat_words"),
        ),
    )


def measured(docs: DataFrame, *keep: str) -> DataFrame:
    """doc_id, the columns ``keep``, stratum (the language) and ``m``, the counts of the text, of every document."""
    return docs.select(docs["doc_id"], *keep, docs["lang"].alias("stratum"), text_counts(docs["text"]).alias("m"))


def base_failed(m: Column) -> Column:
    """The fixed rules: too few words, or more than half of them in repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def rejected(m: Column, cutoffs: Column) -> Column:
    """Whether a ratio lies above its cutoff; ``cutoffs`` maps rules to theirs and may be null."""
    verdict = F.lit(False)
    for rule, (ratio, _) in RULES.items():
        verdict = verdict | F.coalesce(ratio(m) > cutoffs[rule], F.lit(False))
    return verdict


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    series = (x + 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * F.pow(x, 3))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float, steps: int = 10_000) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), for k below the mean; 1 from the mean on.

    The terms are summed downwards from k.  Terms beyond ``steps`` are replaced by the
    geometric series that bounds them, so the value is exact or an upper bound.
    """
    first = F.exp(
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
        + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    )
    ratio = lambda i: i / (n - i + 1) * ((1 - p) / p)
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(acc: Column, j: Column) -> Column:
        term = acc["term"] * ratio(k - j)
        return F.struct(term.alias("term"), (acc["sum"] + term).alias("sum"))

    n_steps = F.least(k, F.lit(steps))
    summed = F.aggregate(
        F.when(n_steps > 0, F.sequence(F.lit(0).cast("bigint"), n_steps - 1)).otherwise(F.array().cast("array<bigint>")),
        start,
        add,
        lambda acc: acc["sum"] + F.when(k > steps, acc["term"] / (1 - ratio(k - steps))).otherwise(0.0),
    )
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.least(F.lit(1.0), first * summed))


def certified_cutoffs(holdout: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """The proven cutoff of each stratum and rule: columns stratum, rule, cutoff.

    ``holdout`` has stratum, good (boolean) and m.  With probability ``1 - error`` every
    returned set of cutoffs rejects at most ``risk`` of the good documents of its stratum or pool.
    """
    longest = max(len(cuts) for _, cuts in RULES.values())
    steps = [(rule, cuts[i]) for i in range(longest) for rule, (_, cuts) in RULES.items() if i < len(cuts)]
    m = F.col("m")
    above = lambda rule, cut: (RULES[rule][0](m) > cut) & ~base_failed(m)
    # Each step keeps the cutoffs before it, so a document stays rejected from its first step on.
    first_step = F.least(*[F.when(above(rule, cut), i) for i, (rule, cut) in enumerate(steps)])
    counts = holdout.withColumn("first_step", first_step).groupBy("stratum").agg(
        F.count_if(F.col("good")).alias("n_good"),
        F.count_if(~F.col("good")).alias("n_bad"),
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("step"),
                    F.lit(rule).alias("rule"),
                    F.lit(cut).alias("cutoff"),
                    F.count_if(F.col("good") & (F.col("first_step") <= i)).alias("all_lost"),
                    F.count_if(F.col("good") & above(rule, cut)).alias("good_lost"),
                    F.count_if(~F.col("good") & above(rule, cut)).alias("bad_caught"),
                )
                for i, (rule, cut) in enumerate(steps)
            ]
        ).alias("steps"),
    )
    level = F.lit(error) / F.count(F.lit(1)).over(Window.partitionBy())
    smaller = Window.orderBy("n_good", "stratum").rowsBetween(Window.unboundedPreceding, -1)
    too_few = lambda n: n * math.log(1 - risk) > F.log("level")
    pooled = too_few(F.col("n_good")) | F.coalesce(too_few(F.col("n_smaller")), F.lit(False))
    strata = counts.withColumn("level", level).withColumn("n_smaller", F.sum("n_good").over(smaller))
    tried = strata.select(
        "stratum", "level", F.when(~pooled, F.struct("stratum")).alias("pool"), "n_good", "n_bad", F.inline("steps")
    )
    together = Window.partitionBy("pool", "step")
    for name in ("n_good", "n_bad", "all_lost", "good_lost", "bad_caught"):
        tried = tried.withColumn(name, F.sum(name).over(together))
    # A later step never rejects fewer, so a step passes only if all before it do.
    proven = tried.where(
        (F.col("n_good") > 0)
        & (binomial_tail(F.col("all_lost"), F.col("n_good"), risk) <= F.col("level"))
        # Worth applying: bad documents are rejected at ten times the rate of good ones.
        & (F.col("bad_caught") * F.col("n_good") > 10 * F.col("good_lost") * F.col("n_bad"))
    )
    return proven.groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct("bad_caught", "cutoff")).alias("cutoff"))


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled rows of ``docs`` with ``good``; a document with several labels counts once, as its worst."""
    worst = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    return docs.join(worst, "doc_id")


def _with_cutoffs(rows: DataFrame, stratum: Column, cutoffs: DataFrame) -> DataFrame:
    """``rows`` with ``_cutoffs``, the map from rule to cutoff of their stratum."""
    by_stratum = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs")
    )
    return rows.join(by_stratum, stratum.eqNullSafe(F.col("_stratum")), "left").drop("_stratum")


def keep_good(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """The documents that pass all rules, with their columns unchanged."""
    # Only labelled texts are counted here.
    holdout = written(measured(labelled(docs.select("doc_id", "lang", "text"), labels), "good"), "quality-holdout")
    cutoffs = written(certified_cutoffs(holdout, risk, error), "quality-cutoffs")
    carried = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_doc"))
    judged = _with_cutoffs(carried, F.col("_doc.lang"), cutoffs)
    passes = F.transform(
        F.array(text_counts(F.col("_doc.text"))), lambda m: ~base_failed(m) & ~rejected(m, F.col("_cutoffs"))
    )
    return judged.where(F.element_at(passes, 1)).select("_doc.*")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document: doc_id, the five counts, base_failed, kept.

    Strata are the documents' languages; ``labels.quality`` calibrates the cutoffs.
    """
    measures = written(measured(table(spark, data_dir, "documents")), "quality-measures")
    cutoffs = certified_cutoffs(labelled(measures, table(spark, data_dir, "labels")))
    m = F.col("m")
    return _with_cutoffs(measures, F.col("stratum"), cutoffs).select(
        "doc_id", "m.*", base_failed(m).alias("base_failed"), (~base_failed(m) & ~rejected(m, F.col("_cutoffs"))).alias("kept")
    )
