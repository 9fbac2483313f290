"""Repeated lines removed across documents, in DataFrame functions only.

A line is removed if an earlier line is equal, or, for longer lines, if one word
replaced, added or left out turns one into the other.  "Earlier" is by document
id and line number, and case and spacing do not count.

Equal lines meet by their hash.  For near lines, every line emits its deletion
neighbourhood: the hash of the line without each of its words.

* Lines that differ in one replaced word share the hash, and the place, of what
  is left.  All lines of such a group are one edit apart, so each is compared
  with the earliest only and no pairs within a group are formed.
* A line with a word too many equals the shorter line once that word is gone.

Before that, lines without any partner are set aside: one edit leaves the first
or the last half of a line intact, so a line whose halves both occur nowhere
else has no near line.  Links are verified by their edit distance in words.

Edge cases: blank lines always stay, and lines of fewer than ``min_words_near``
words go only if an earlier line is equal.  A null text stays null.  Documents keep their row even if no line is left.
Rows alike in id and text are treated alike, so copies of whole rows both keep
their lines.  Null ids come last in the order.  Other columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.storage import written
from quire.sources.catalog import table

MIN_WORDS_NEAR = 10
_BLANK = r"[\x20\x09-\x0D]+"


def _owner(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that has a word: line (its hash), place (its rank among all lines) and words."""
    last = F.coalesce(docs["doc_id"].cast("long"), F.lit(2**63 - 1))
    exploded = docs.select(
        last.alias("doc"), _owner(docs).alias("owner"), F.posexplode(F.split(docs["text"], "\n")).alias("n", "text")
    )
    words = F.array_remove(F.split(F.lower("text"), _BLANK), "")
    placed = exploded.select(F.struct("doc", "owner", "n").alias("place"), words.alias("words"))
    return placed.where(F.size("words") > 0).select(F.xxhash64("words").alias("line"), "place", "words")


def _halves(words: Column) -> Column:
    """Hashes of a line's first and last half, at the lengths that it shares with near lines."""
    size = F.size(words)
    half = lambda n: F.floor((n - 1) / 2).cast("int")
    both = F.array_distinct(F.array(half(size), half(size + 1)))
    return F.flatten(
        F.transform(
            both,
            lambda p: F.array(
                F.xxhash64(F.lit("first"), p, F.slice(words, F.lit(1), p)),
                F.xxhash64(F.lit("last"), p, F.slice(words, size - p + 1, p)),
            ),
        )
    )


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Whether one word replaced, added or left out turns ``a`` into ``b``."""
    longest = F.greatest(F.size(a), F.size(b))
    # Words equal from the front: those before the first place where the lines differ.
    same = lambda x, y: F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False) - 1
    front = same(a, b)
    return (front < 0) | (front + F.greatest(same(F.reverse(a), F.reverse(b)), F.lit(0)) >= longest - 1)


def _with_possible_partner(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """The lines (line, place, words) of which some other line shares a half."""
    halves = firsts.where(F.size("halves") > 0).select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b")
    candidates = written(halves.join(shared, "half", "left_semi").select("line").distinct(), "line-candidates")
    first_places = firsts.select("line", F.col("place").alias("first")).join(candidates, "line", "left_semi")
    # As one string a line is a third of the size that its words have in an array.
    joined = lines.select("line", "place", F.array_join("words", " ").alias("text"))
    texts = joined.join(written(first_places, "line-places"), "line").where(F.col("place") == F.col("first"))
    distinct = texts.select("line", "place", "text").dropDuplicates(["line"])
    return written(distinct.select("line", "place", F.split("text", " ").alias("words")), "line-texts")


def near_repeats(texts: DataFrame) -> DataFrame:
    """The lines of (line, place, words) that are one edit from an earlier line; ``texts`` has distinct lines."""
    at_place = F.transform("words", lambda w, i: F.xxhash64(w, i))
    alone = F.transform("words", lambda w: F.xxhash64(w))
    total = lambda hashes: F.aggregate(hashes, F.lit(0).cast("bigint"), lambda a, h: a.bitwiseXOR(h))
    hashed = texts.select("line", "place", at_place.alias("at_place"), alone.alias("alone")).select(
        "line", "place", "at_place", "alone", total("at_place").alias("all_placed"), total("alone").alias("all_words")
    )
    replaced = hashed.select("line", "place", "all_placed", F.posexplode("at_place").alias("i", "h")).select(
        "line", "place", F.xxhash64("i", F.col("all_placed").bitwiseXOR(F.col("h"))).alias("rest")
    )
    groups = replaced.groupBy("rest").agg(
        F.min(F.struct("place", "line")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    pairs = replaced.join(groups.where("n > 1"), "rest").select("line", F.col("first.line").alias("other"))
    shortened = hashed.select("line", "all_words", F.explode(F.array_distinct("alone")).alias("h")).select(
        "line", F.col("all_words").bitwiseXOR(F.col("h")).alias("rest")
    )
    whole = hashed.select(F.col("line").alias("other"), F.col("all_words").alias("rest"))
    links = pairs.unionByName(shortened.join(whole, "rest").select("line", "other")).where("line <> other").distinct()
    one = texts.select("line", F.col("place").alias("place_a"), F.col("words").alias("words_a"))
    two = texts.select(F.col("line").alias("other"), F.col("place").alias("place_b"), F.col("words").alias("words_b"))
    verified = links.join(one, "line").join(two, "other").where(_one_edit_apart(F.col("words_a"), F.col("words_b")))
    later = F.when(F.col("place_a") > F.col("place_b"), F.col("line")).otherwise(F.col("other"))
    return verified.select(later.alias("line")).distinct()


def without_repeated_lines(docs: DataFrame, min_words_near: int = MIN_WORDS_NEAR) -> DataFrame:
    """``docs`` with every repeated line removed from ``text``; all other columns as they were."""
    lines = _lines(docs)
    halves = F.when(F.size("words") >= min_words_near, _halves(F.col("words"))).otherwise(F.array().cast("array<bigint>"))
    firsts = written(
        lines.select("line", "place", halves.alias("halves"))
        .groupBy("line")
        .agg(F.min(F.struct("place", "halves")).alias("first"))
        .select("line", "first.*"),
        "line-firsts",
    )
    near = near_repeats(_with_possible_partner(lines, firsts))
    kept = (
        firsts.join(near, "line", "left_anti")
        .groupBy(F.col("place.owner").alias("_owner"))
        .agg(F.collect_set("place.n").alias("_kept"))
    )
    carried = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_doc"), _owner(docs).alias("_owner"))
    joined = carried.join(kept, "_owner", "left")
    blank = lambda line: ~line.rlike(r"[^\x20\x09-\x0D]")
    in_kept = lambda n: F.coalesce(F.array_contains("_kept", n), F.lit(False))
    text = F.array_join(F.filter(F.split("_doc.text", "\n"), lambda line, n: in_kept(n) | blank(line)), "\n")
    return joined.select(*[text.alias(c) if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated lines: doc_id and the text that is left."""
    return without_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
