"""Dictionary word segmentation of unspaced Chinese text.

Forward maximum matching: scanning left to right, skip whitespace; take the
longest dictionary word starting at the current position; failing that, one
Han character; failing that, the longest run of characters that are neither
whitespace nor Han.  Words are joined by single spaces.

The dictionary is a table (``word``, ``freq``) of any size.  A ``Matcher`` prepares it
once for any number of tables or micro-batches: a small one is sent to every executor,
a larger one is joined with the sequences that occur in each text, so a text only ever
meets its own words.  Both find the same words.  Texts reach Python a hundred at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import java_trim
from quire.runtime import fits, freeze
from quire.worker import kept

# Whitespace skipped between words: space, tab, LF, VT, FF, CR.
SEGMENT_SPACE = " \t\n\x0b\x0c\r"
_HAN = regex.compile(r"\p{Han}")
_OTHER_RUN = regex.compile(r"[^ \t\n\x0b\x0c\r\p{Han}]+")

# Dictionaries up to this size are sent to the executors (about ten times as much in a worker's memory).
MAX_BROADCAST_BYTES = 32 << 20
# Places of a text whose sequences are held at once.
PLACES_AT_ONCE = 20_000

# Segments a text column of a table into a new column: (rows, text column, new column) -> rows.
Segmenter = Callable[[DataFrame, str, str], DataFrame]


class WordIndex:
    """Dictionary words grouped by first character, lengths longest first."""

    def __init__(self, words):
        self.words = set(words)
        by_first: dict[str, set[int]] = {}
        for w in self.words:
            by_first.setdefault(w[0], set()).add(len(w))
        self.lengths = {c: sorted(ls, reverse=True) for c, ls in by_first.items()}

    def longest_at(self, text: str, i: int) -> int:
        for size in self.lengths.get(text[i], ()):
            if i + size <= len(text) and text[i : i + size] in self.words:
                return size
        return 0

    def segment(self, text: str | None) -> str | None:
        return walk(text, self.longest_at)


def pieces(text: str, longest_at):
    """The pieces of forward maximum matching, each with whether it is a dictionary word.

    ``longest_at(text, i)`` is the longest word length at i (0 if none).
    """
    i, n = 0, len(text)
    while i < n:
        c = text[i]
        if c in SEGMENT_SPACE:
            i += 1
            continue
        size = longest_at(text, i)
        if size:
            taken = text[i : i + size]
        elif _HAN.match(c):
            taken = c
        else:
            taken = _OTHER_RUN.match(text, i).group(0)
        yield taken, size > 0
        i += len(taken)


def walk(text: str | None, longest_at) -> str | None:
    """``text`` as its pieces joined by spaces."""
    return None if text is None else " ".join(piece for piece, _ in pieces(text, longest_at))


def han_coverage(text: str, longest_at) -> tuple[int, int]:
    """How many Han characters a text has, and how many of them lie in dictionary words."""
    counts = [(len(_HAN.findall(piece)), known) for piece, known in pieces(text, longest_at)]
    return sum(n for n, _ in counts), sum(n for n, known in counts if known)


def clean_dictionary(dictionary: DataFrame, word_col: str = "word") -> DataFrame:
    """Trimmed, non-empty, distinct dictionary words as one ``word`` column."""
    w = java_trim(F.col(word_col))
    return (
        dictionary.select(w.alias("word"))
        .where(F.col("word").isNotNull() & (F.col("word") != ""))
        .distinct()
    )


class Matcher:
    """Longest dictionary words in texts, for a dictionary of any size."""

    def __init__(self, dictionary: DataFrame, word_col: str = "word", max_broadcast: int = MAX_BROADCAST_BYTES):
        words = clean_dictionary(dictionary, word_col)
        self._index = self._words = None
        if fits(words, max_broadcast):
            self._index = self._shipped(words)
        else:
            self._words = freeze(words)
            self._lengths = [n for (n,) in self._words.select(F.length("word")).distinct().collect()]

    @staticmethod
    def _shipped(words: DataFrame) -> Callable[[], WordIndex]:
        """A function that gives tasks the ``WordIndex``, which each Python worker builds once."""
        shipped = words.sparkSession.sparkContext.broadcast(words.toArrow().column("word").to_pylist())
        key = uuid.uuid4().hex

        def index() -> WordIndex:
            indexes = kept("segmenter", dict)  # of the latest dictionary only
            if key not in indexes:
                indexes.clear()
                indexes[key] = WordIndex(shipped.value)
            return indexes[key]

        return index

    def with_column(
        self, rows: DataFrame, text_col: str, out_col: str, work: Callable[[str | None, Callable], Any], returns: str
    ) -> DataFrame:
        """``rows`` with ``out_col``: ``work(text, longest_at)`` of every text, of the type ``returns``."""
        if self._index is not None:
            index = self._index

            matched = F.udf(lambda text: work(text, index().longest_at), returns, useArrow=False)
            return rows.withColumn(out_col, matched(F.col(text_col)))

        matched_own = F.udf(lambda text, own: work(text, WordIndex(own or ()).longest_at), returns, useArrow=False)

        numbered = freeze(rows.withColumn("_row", F.monotonically_increasing_id()))
        own = self._words_of(numbered.select("_row", text_col))
        joined = numbered.join(own, "_row", "left").withColumn(out_col, matched_own(F.col(text_col), F.col("_own")))
        return joined.drop("_row", "_own")

    def _words_of(self, texts: DataFrame) -> DataFrame:
        """``_row``, ``_own``: the dictionary words that occur in each text of (``_row``, text)."""
        lengths = self._lengths
        schema = pa.schema([("_row", pa.int64()), ("word", pa.string())])

        def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, text in ((row.as_py(), text.as_py()) for row, text in zip(*batch.columns)):
                    for start in range(0, len(text or ""), PLACES_AT_ONCE):
                        places = range(start, min(start + PLACES_AT_ONCE, len(text)))
                        some = {text[i : i + n] for n in lengths for i in places if i + n <= len(text)}
                        yield pa.RecordBatch.from_pydict({"_row": [row] * len(some), "word": sorted(some)}, schema)

        found = texts.mapInArrow(sequences, "_row long, word string").join(self._words, "word")
        return found.groupBy("_row").agg(F.collect_set("word").alias("_own"))

    def segment(self, rows: DataFrame, text_col: str, out_col: str) -> DataFrame:
        """``rows`` with ``out_col``: the text as words joined by spaces."""
        return self.with_column(rows, text_col, out_col, walk, "string")

    def coverage(self, rows: DataFrame, text_col: str, out_col: str) -> DataFrame:
        """``rows`` with ``out_col``: the text's ``han_characters`` and the ``covered_characters`` among them."""
        counts = self.with_column(
            rows, text_col, out_col, lambda text, longest_at: list(han_coverage(text or "", longest_at)), "array<long>"
        )
        named = F.struct(F.col(out_col)[0].alias("han_characters"), F.col(out_col)[1].alias("covered_characters"))
        return counts.withColumn(out_col, named)


def as_segmenter(words: DataFrame | Segmenter) -> Segmenter:
    """A dictionary's segmenter; a caller's own segmenter is returned as it is."""
    return Matcher(words).segment if isinstance(words, DataFrame) else words
