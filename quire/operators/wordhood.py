"""Words that a dictionary lacks, found by how character sequences behave in texts.

A sequence of Han characters is likely a word if its parts occur together far more
often than apart (cohesion) and if it stands in varied surroundings (entropy).

Every sequence that starts at a place is a beginning of the same few characters.  So each
place of a text is sent once, as a window of numbers: the character before it and the five
from it on.  Windows are shuffled by their first two characters; all sequences, what stands
before them and what follows are then counted where the windows lie, and only sequences
that are frequent enough are stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.segment import clean_dictionary
from quire.runtime import freeze
from quire.worker import kept

LONGEST_WORD = 4
TEXTS_AT_ONCE = 200
# Characters of text whose windows are counted by one task.
CHARACTERS_PER_TASK = 1_000_000
# Han characters lie below 2**18, so three fit into a long.
_BITS = 18
_CHARACTER = (1 << _BITS) - 1


def _han_characters() -> np.ndarray:
    """For every number below 2**18, whether it is a Han character."""
    is_han = np.zeros(1 << _BITS, dtype=bool)
    plain = (chr(c) for c in range(1 << _BITS) if not 0xD800 <= c < 0xE000)
    is_han[[ord(c) for c in regex.findall(r"\p{Han}", "".join(plain))]] = True
    return is_han


def text_windows(text: str, is_han: np.ndarray) -> np.ndarray:
    """``pair``, ``rest``, ``edge`` of every Han character of a text, as columns of numbers.

    ``pair`` holds the character and the next one, ``rest`` the three after them, up to the
    first that is not Han; what lies beyond is 0.  ``edge`` holds the character before (0 if not
    Han) and a bit each for the sequences of 2, 3 and 4 characters that the text has here first.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    codes = np.where(is_han[np.minimum(codes, _CHARACTER)] & (codes <= _CHARACTER), codes, 0)
    padded = np.concatenate([[0], codes, np.zeros(LONGEST_WORD, dtype=np.int64)])
    places = np.flatnonzero(codes)
    from_here = [codes[places]]
    for i in range(1, LONGEST_WORD + 1):
        from_here.append(np.where(from_here[-1] > 0, padded[places + 1 + i], 0))
    pair = from_here[0] << _BITS | from_here[1]
    rest = (from_here[2] << _BITS | from_here[3]) << _BITS | from_here[4]
    edge = padded[places] << 3
    # Numbers for the sequences of this text, each made of the number of its beginning and one more character.
    number = pair
    for size in range(2, LONGEST_WORD + 1):
        if size > 2:
            number = number << _BITS | from_here[size - 1]
        _, first, number = np.unique(number, return_index=True, return_inverse=True)
        edge[first] |= 1 << (size - 2)
    return np.stack([pair, rest, edge])


def windows(texts: DataFrame, column: str) -> DataFrame:
    """The ``text_windows`` of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_han = kept("han characters", _han_characters)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.column(0).slice(i, TEXTS_AT_ONCE).to_pylist()
                found = np.concatenate([text_windows(text or "", is_han) for text in some], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["pair", "rest", "edge"])

    return texts.select(texts[column]).mapInArrow(run, "pair long, rest long, edge long")


def _sequence(pair: Column, rest: Column) -> Column:
    """The text of a sequence given by its numbers."""
    codes = [F.shiftright(pair, _BITS), pair.bitwiseAND(_CHARACTER), F.shiftright(rest, _BITS), rest.bitwiseAND(_CHARACTER)]
    written = [F.when(c > 0, F.lpad(F.hex(c), 8, "0")).otherwise("") for c in codes]
    return F.decode(F.unhex(F.concat(*written)), "UTF-32")


def sequence_counts(texts: DataFrame, column: str, min_count: int) -> DataFrame:
    """Sequences of 2 to 4 Han characters: ``sequence``, ``n``, ``texts``, ``left_entropy``, ``right_entropy``.

    Those of 3 and 4 characters occur ``min_count`` times or more.  All pairs are there, also a character
    and the end of its run (one character long), so that single characters can be summed up.
    """
    stored = freeze(texts.select(F.coalesce(column, F.lit("")).alias("text")))
    characters = stored.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    dealt = windows(stored, "text").repartition(1 + characters // CHARACTERS_PER_TASK, "pair")

    # A sequence's size and characters after the pair, a neighbour, its side, and whether the text has it here first.
    before, third, third_and_fourth = F.shiftright("edge", 3), F.shiftright("rest", 2 * _BITS), F.shiftright("rest", _BITS)
    fourth, fifth = third_and_fourth.bitwiseAND(_CHARACTER), F.col("rest").bitwiseAND(_CHARACTER)
    no_more = F.lit(0).cast("long")

    def marks(size: int, own: Column, after: Column, there: Column) -> list[Column]:
        word = F.shiftleft(F.lit(size - 2).cast("long"), 2 * _BITS).bitwiseOR(own)
        first = F.shiftright("edge", size - 2).bitwiseAND(1)
        sides = [(before, 0, first), (after, 1, no_more)]
        packed = [
            F.shiftleft(F.shiftleft(word, _BITS).bitwiseOR(near), 2).bitwiseOR(F.lit(2 * side).cast("long")).bitwiseOR(flag)
            for near, side, flag in sides
        ]
        return [F.when(there, p) for p in packed]

    here = F.array(
        *marks(2, no_more, third, F.lit(True)),
        *marks(3, F.shiftleft(third, _BITS), fourth, third > 0),
        *marks(4, third_and_fourth, fifth, fourth > 0),
    )
    seen = dealt.select("pair", F.explode(here).alias("mark")).where(F.col("mark").isNotNull())
    # Both aggregates keep to the tasks that hold the pair.
    near = seen.groupBy("pair", F.shiftright("mark", 1).alias("near")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("mark").bitwiseAND(1)).alias("texts")
    )
    left = F.col("near").bitwiseAND(1) == 0
    logs = F.col("n") * F.log2("n")
    counts = near.groupBy("pair", F.shiftright("near", _BITS + 1).alias("word")).agg(
        F.sum(F.when(left, F.col("n")).otherwise(0)).alias("n"), F.sum("texts").alias("texts"),
        F.sum(F.when(left, logs).otherwise(0.0)).alias("left"), F.sum(F.when(left, 0.0).otherwise(logs)).alias("right"),
    )
    is_pair = F.shiftright("word", 2 * _BITS) == 0
    rest = F.col("word").bitwiseAND((1 << 2 * _BITS) - 1)
    return counts.where(is_pair | (F.col("n") >= min_count)).select(
        _sequence(F.col("pair"), rest).alias("sequence"), "n", "texts", _entropy("left"), _entropy("right")
    )


def _entropy(side: str) -> Column:
    """Entropy of the neighbours on one side, from the sum of n log n over them."""
    bits = F.log2("n") - F.col(side) / F.col("n")
    return F.when(bits > 1e-12, bits).otherwise(0.0).alias(f"{side}_entropy")


def discover_words(texts: DataFrame, column: str, dictionary: DataFrame, min_count: int = 5) -> DataFrame:
    """Sequences of 2 to 4 Han characters that are frequent and in no dictionary, with their measures.

    Returns ``word``, ``occurrences``, ``articles``, ``cohesion``, ``left_entropy``, ``right_entropy``.
    """
    counts = freeze(sequence_counts(texts, column, min_count))
    size = F.length("sequence")
    # Every character begins one pair, be it with the end of its run.
    single = freeze(counts.where(size <= 2).groupBy(F.left("sequence", F.lit(1)).alias("sequence")).agg(F.sum("n").alias("n")))
    total = single.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    known = clean_dictionary(dictionary).select(F.col("word").alias("sequence"))
    frequent = counts.where((size >= 2) & (F.col("n") >= min_count))
    words = frequent.join(known, "sequence", "left_anti").withColumnRenamed("sequence", "word")

    cuts = F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("cut")
    halves = words.select("word", cuts).select(
        "word", "cut",
        F.explode(F.array(F.expr("left(word, cut)"), F.expr("substring(word, cut + 1)"))).alias("sequence"),
    )
    # A part of a frequent sequence is at least as frequent itself.
    several = frequent.where(size < LONGEST_WORD).select("sequence", "n")
    parts = several.unionByName(single).select("sequence", F.log2("n").alias("log_n"))
    by_cut = halves.join(parts, "sequence").groupBy("word", "cut").agg(F.sum("log_n").alias("apart"))
    apart = by_cut.groupBy("word").agg(F.max("apart").alias("apart"))
    return words.join(apart, "word").select(
        "word", F.col("n").alias("occurrences"), F.col("texts").alias("articles"),
        (F.log2("n") + F.log2(F.lit(float(total or 1))) - F.col("apart")).alias("cohesion"),
        "left_entropy", "right_entropy",
    )
