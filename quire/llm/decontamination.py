"""Passages of benchmark items found in documents.

All windows of an item's size are fingerprinted with a 64-bit SimHash of their
word pairs.  Window sizes lie on a ladder whose steps grow by a quarter, so that
items of similar size share their windows; an item is looked up by its first and
its last window of the step below its size.  Windows within 11 bits of such a
fingerprint are candidates: cut into four blocks of 16 bits, at least one block
then differs in two bits at most, and a list for every value of a block finds
all candidates.  A candidate counts if the words in the item's
place are similar to the item: the weighted Jaccard similarity of their five-word
shingles, each weighted by how often it occurs, is at least 0.8.

Windows of all sizes come from one running sum of bit votes, so each costs a few
vector operations.  Items are handled in blocks of bounded size, each against
all documents.

Edge cases: null or empty documents hold nothing; an item of fewer than five words, such as
"yes" or "the end", is found only where it is all that a document says; an item without words
is never found; repeated rows and null ids are searched
like any other; repeated items are found once for each item id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.words import shingle_hashes, word_hashes
from quire.sources.catalog import table

SHINGLE = 5
MIN_SIMILARITY = 0.8
RADIUS = 11
ITEMS_AT_ONCE = 20_000
BYTES_AT_ONCE = 1 << 20
_STEP = 8192  # window starts per vector operation, so that the sums stay in the processor's cache


def _window_size(words: int) -> int:
    """The largest step of the ladder of window sizes that is not longer than an item."""
    size = SHINGLE
    while (larger := max(size + 1, size * 5 // 4)) <= words:
        size = larger
    return size


def _window_prints(pairs: np.ndarray, sizes: list[int]) -> Iterator[np.ndarray]:
    """For each size the fingerprints of all windows of so many word pairs: the majority of each bit."""
    # One byte per bit, eight to a 64-bit number: sums carry over between bytes, but the
    # difference of two sums is the window's own, and its counts fit their bytes.
    bits = np.unpackbits(pairs.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    votes = np.zeros((len(pairs) + 1, 8), np.uint64)
    for lane in range(8):
        np.cumsum(bits[:, lane], out=votes[1:, lane])
    wide = None
    for size in sizes:
        starts = max(len(votes) - size, 0)
        if size < 256:
            counts = (votes[size : size + starts] - votes[:starts]).view(np.uint8)
        else:
            if wide is None:
                wide = np.zeros((len(votes), 64), np.uint32)
                np.cumsum(bits.view(np.uint8), axis=0, out=wide[1:])
            counts = wide[size : size + starts] - wide[:starts]
        yield np.packbits(counts.ravel() > size // 2).view(np.uint64)


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two rows of shingles."""
    values, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a = np.bincount(which[: len(a)], minlength=len(values))
    in_b = np.bincount(which[len(a) :], minlength=len(values))
    return float(np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum())


class ItemIndex:
    """Fingerprints of benchmark items by window size, with lists for each block of 16 bits."""

    def __init__(self, items: list[tuple[int, str]]):
        near = [0, *(sum(1 << b for b in bits) for n in (1, 2) for bits in combinations(range(16), n))]
        by_size: dict[int, list] = {}
        self._short: dict[bytes, list[tuple[int, int]]] = {}  # by their words
        for item_id, text in items:
            words, _ = word_hashes([text.lower()])
            if len(words) >= SHINGLE:
                size = _window_size(len(words))
                prints = next(_window_prints(shingle_hashes(words, 2), [size - 1]))
                entry = (item_id, len(words), shingle_hashes(words, SHINGLE))
                # Where the item begins, seen from the window.
                by_size.setdefault(size, []).extend([(prints[0], 0, *entry), (prints[-1], size - len(words), *entry)])
            elif len(words):
                self._short.setdefault(words.tobytes(), []).append((item_id, len(words)))
        self._sizes = sorted(by_size)
        self._entries = [[e[1:] for e in by_size[size]] for size in self._sizes]
        self._prints = [np.array([e[0] for e in by_size[size]], np.uint64) for size in self._sizes]
        self._tables = [[self._table(block, near) for block in p.view("<u2").reshape(-1, 4).T] for p in self._prints]

    @staticmethod
    def _table(block: np.ndarray, near: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By block value: how many entries are close to it, where their list starts, and all lists in a row."""
        values = (block[:, None] ^ np.array(near, np.uint16)).ravel()
        counts = np.bincount(values, minlength=1 << 16).astype(np.int32)
        entries = np.repeat(np.arange(len(block)), len(near))[np.argsort(values, kind="stable")]
        return counts, (np.cumsum(counts) - counts).astype(np.int32), entries

    def _candidates(self, found: np.ndarray, k: int) -> Iterator[tuple[int, int]]:
        """(window, entry) of the fingerprints within the radius."""
        pairs = set()
        for (counts, starts, entries), block in zip(self._tables[k], found.view("<u2").reshape(-1, 4).T):
            listed = counts.take(block)
            at = np.flatnonzero(listed)
            listed = listed[at]
            window = np.repeat(at, listed)
            begin = np.repeat(starts.take(block[at]) - np.cumsum(listed) + listed, listed)
            entry = entries[begin + np.arange(len(begin))]
            near = np.flatnonzero(np.bitwise_count(found[window] ^ self._prints[k][entry]) <= RADIUS)
            pairs.update(zip(window[near].tolist(), entry[near].tolist()))
        return iter(sorted(pairs))

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text the best place of every item found in it."""
        words, counts = word_hashes([(text or "").lower() for text in texts])
        ends = np.cumsum(counts)
        pairs = shingle_hashes(words, 2)
        best: list[dict[int, dict]] = [{} for _ in texts]
        for text in np.flatnonzero(counts < SHINGLE):
            for item_id, length in self._short.get(words[ends[text] - counts[text] : ends[text]].tobytes(), []):
                best[text][item_id] = {"item_id": item_id, "word": 0, "words": length, "similarity": 1.0}
        for low in range(0, len(pairs) if self._sizes else 0, _STEP):
            part = pairs[low : low + _STEP + self._sizes[-1]]
            for k, found in enumerate(_window_prints(part, [size - 1 for size in self._sizes])):
                for i, n in self._candidates(found[:_STEP], k):
                    shift, item_id, length, shingles = self._entries[k][n]
                    text = int(np.searchsorted(ends, low + i, "right"))
                    first = int(ends[text] - counts[text])
                    start = max(low + i + shift, first)
                    own = shingle_hashes(words[start : min(low + i + shift + length, ends[text])], SHINGLE)
                    similarity = _similarity(own, shingles)
                    if similarity >= max(MIN_SIMILARITY, best[text].get(item_id, {"similarity": 0})["similarity"]):
                        best[text][item_id] = {
                            "item_id": item_id, "word": start - first, "words": length, "similarity": similarity
                        }
        return [sorted(found.values(), key=lambda m: (m["word"], m["item_id"])) for found in best]


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    chosen = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    blocks = max(1, -(-chosen.count() // ITEMS_AT_ONCE))
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [(r.item_id, r.text) for r in part.collect()]


def _with_matches(docs: DataFrame, items: list[tuple[int, str]], *keep: Column) -> DataFrame:
    index = ItemIndex(items)
    chosen = docs.select(F.struct(*keep).alias("kept"), docs["text"])
    match = pa.struct([("item_id", pa.int64()), ("word", pa.int64()), ("words", pa.int64()), ("similarity", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found, begin, size = batch.column(1).to_pylist(), [], 0, 0
            for i, text in enumerate(texts, 1):
                size += len(text or "")
                if size > BYTES_AT_ONCE or i == len(texts):
                    found += index.search(texts[begin:i])
                    begin, size = i, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(match))], names=["kept", "matches"]
            )

    kind = chosen.schema["kept"].dataType.simpleString()
    fields = "array<struct<item_id:bigint,word:bigint,words:bigint,similarity:double>>"
    return chosen.mapInArrow(run, f"kept {kind}, matches {fields}")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, first word, words, similarity."""
    found = None
    for items in _item_blocks(benchmark):
        part = _with_matches(docs, items, docs["doc_id"]).select("kept.doc_id", F.inline("matches"))
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    for items in _item_blocks(benchmark):
        clean = _with_matches(docs, items, *[docs[c] for c in docs.columns]).where(F.size("matches") == 0)
        docs = clean.select("kept.*")
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in ``documents``, with their place and similarity."""
    return benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
