"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in a few bits.

A fingerprint bit is the majority of that bit over the hashes of all word
shingles.  Fingerprints within four bits are found without comparing all pairs:
a fingerprint is cut into three segments, and the perfect binary Golay code maps
each segment to a 12-bit codeword index.  The indices of a segment and of its
one-bit neighbours (one or six in all) make a fuzzy key: segments within two bits
of each other always share an index.  Four errors fall on three segments in one
of two ways, and each has its keys:

* a segment is free of errors, and one of the others has two at most: that
  segment itself with a fuzzy index of the other;
* every segment has an error, so none has more than two: fuzzy indices of all.

Equal keys bring candidates together, their bit distance is verified, and each
group of equal keys passes on only as many links as connect it.  Documents with
equal fingerprints are one node throughout.

Edge cases: a null or empty text has fingerprint zero and is linked like any
other; a text shorter than a shingle is one shingle; repeated rows and null ids
take part; an empty table gives an empty result.  Only doc_id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.components import connected
from quire.runtime import freeze
from quire.sources.catalog import table
from quire.worker import kept

HASH_SEED = 42
MAX_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, of the (23, 12) Golay code


def fingerprint(text: str | None, words_per_shingle: int = 4) -> int:
    """SimHash of a text's lower-cased word shingles; zero without words."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(words_per_shingle, len(words)) - 1 :].tolist()
    hash64 = xxhash.xxh64_intdigest
    hashes = np.fromiter((hash64(line[a:b], HASH_SEED) for a, b in zip(starts, stops)), "<u8", len(stops))
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes)).view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """doc_id and fingerprint (a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, words_per_shingle) for t in batch.column(1).to_pylist()]
            signed = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], names=["doc_id", "fingerprint"])

    chosen = docs.select(docs["doc_id"].cast("long"), docs["text"])
    return chosen.mapInArrow(run, "doc_id long, fingerprint long")


def _nearest_codewords() -> np.ndarray:
    """The index of the only codeword within three bits, for each 23-bit word."""
    messages = np.arange(4096, dtype=np.uint32)
    words = np.zeros(4096, np.uint32)
    for bit in range(12):
        words ^= np.where(messages >> bit & 1, np.uint32(_GENERATOR << bit), np.uint32(0))
    errors = [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)]
    table = np.zeros(1 << 23, np.uint16)
    for error in errors:
        table[words ^ np.uint32(error)] = messages
    return table


def _fuzzy(segment: np.ndarray, width: int) -> list[np.ndarray]:
    """Index columns of a segment and its one-bit neighbours, with repeats marked by -1."""
    nearest = kept("golay", _nearest_codewords)
    flips = np.array([0, *(1 << b for b in range(width))], np.int64)
    indices = np.sort(nearest[segment[:, None] ^ flips].astype(np.int64), axis=1)
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    indices = -np.sort(-indices, axis=1)
    return [column for column in indices.T if (column >= 0).any()]


def search_keys(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of fingerprints, in blocks of (positions, keys)."""
    raw = [(prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64) for first, width in SEGMENTS]
    fuzzy = [_fuzzy(segment, width) for segment, (_, width) in zip(raw, SEGMENTS)]
    for kind, (exact, near) in enumerate(permutations(range(3), 2), 1):
        for index in fuzzy[near]:
            at = np.flatnonzero(index >= 0)
            yield at, kind << 40 | raw[exact][at] << 12 | index[at]
    for first in fuzzy[0]:
        for second in fuzzy[1]:
            for third in fuzzy[2]:
                at = np.flatnonzero((first >= 0) & (second >= 0) & (third >= 0))
                if len(at):
                    yield at, first[at] << 24 | second[at] << 12 | third[at]


def _linked(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by key: links that connect all rows of a key within ``max_bits`` of each other."""
    root = np.arange(len(keys))
    step, at = 1, np.arange(len(keys) - 1)
    while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        while len(near := near[root[near] != root[near + step]]):
            high, low = np.maximum(root[near], root[near + step]), np.minimum(root[near], root[near + step])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
        step += 1
    moved = np.flatnonzero(root != np.arange(len(keys)))
    return prints[moved], prints[root[moved]]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` (four at most) of each other."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys guarantee distances up to {MAX_BITS} bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(values), 5000):
                part = values[i : i + 5000]
                blocks = list(search_keys(part.view(np.uint64)))
                at, keys = (np.concatenate(x) for x in zip(*blocks))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[at])], names=["key", "print"])

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in batches:
            keys, values = (
                np.concatenate([old, batch.column(i).to_numpy(zero_copy_only=False)]) for i, old in enumerate(held)
            )
            # The last key may go on in the next batch.
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield links(keys[:cut], values[:cut])
            held = (keys[cut:], values[cut:])
        yield links(*held)

    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = _linked(keys, values.view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    distinct = prints.select("fingerprint").distinct()
    keys = distinct.mapInArrow(keyed, "key long, print long")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(verified, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id, the least doc_id reachable over near fingerprints."""
    prints = freeze(fingerprints(docs, words_per_shingle))
    roots = connected(near_links(prints, max_bits)).select(F.col("node").alias("fingerprint"), "root")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(roots, "fingerprint", "left")
    nodes = freeze(nodes.select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first"))
    groups = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(nodes.join(groups, "root").drop("first", "root"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def one_per_group(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group; columns unchanged."""
    row = F.xxhash64(docs["doc_id"], docs["text"])
    found = near_duplicates(docs.select(row.alias("doc_id"), docs["text"]), words_per_shingle, max_bits)
    chosen = found.select(F.col("component_id").alias("_row")).distinct()
    carried = docs.select(row.alias("_row"), F.struct(*[docs[c] for c in docs.columns]).alias("_doc"))
    return carried.join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).select("_doc.*")


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and near-duplicate group."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
