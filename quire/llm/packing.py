"""Documents packed into token sequences of one length with little padding.

Each document is tokenized, closed by an end id, and cut into full windows and
a rest.  Full windows need no packing.  The rests go into open windows by best
fit decreasing: taken from long to short, each goes where the least room stays
free.  A segment tree over the remaining room finds that window in a few steps.

Rests are dealt by hash into groups of bounded size that are packed apart from
each other; Spark sorts each group by length, so a task holds open windows only.
Each group leaves at most a few windows half full.

Edge cases: a null or empty text is a document of the end id alone; repeated
rows and null ids are packed one by one; an empty table gives an empty result.
Only the columns named by the caller are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tokens import encoder, tokenizer_json
from quire.sources.catalog import table

# Documents in a group that is packed as one; each group ends with a few half-full windows.
GROUP_DOCUMENTS = 10_000
DOCUMENTS_AT_ONCE = 500


class RoomTree:
    """Open windows by remaining room: a segment tree whose leaves are amounts of room."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, room: int, window: int) -> None:
        self._windows[room].append(window)
        self._count(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) of the least room that is at least ``need``."""
        node = need + self._leaves
        while not self._open[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._count(room, -1)
        return room, self._windows[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._open[node] += change
            node >>= 1


def cut_documents(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, with_ids: bool = False
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens and, if asked for, input_ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for i in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(i, DOCUMENTS_AT_ONCE)
                rows: list[tuple] = []
                pieces: list[bytes] = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, length):
                        piece = ids[4 * start : 4 * (start + length)]
                        rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
                        if with_ids:
                            pieces.append(piece)
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_ids:
                    ends = np.cumsum([0, *(len(p) // 4 for p in pieces)])
                    flat = np.frombuffer(b"".join(pieces), "<u4").astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)))
                    names.append("input_ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    chosen = docs.select(docs["doc_id"].cast("long"), docs["text"])
    return chosen.mapInArrow(cut, schema + ", input_ids array<int>" * with_ids)


def pack_pieces(pieces: DataFrame, groups: int, length: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence of ``length`` tokens."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        room, windows = RoomTree(length), 0
        first = TaskContext.get().partitionId() << 32
        for batch in batches:
            sequences, offsets = [], []
            for size in batch.column("length").to_pylist():
                free, window = room.take_tightest(size) or (length, windows)
                windows += window == windows
                sequences.append(first + window)
                offsets.append(length - free)
                if free > size:
                    room.add(free - size, window)
            places = [pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())]
            names = [*batch.schema.names, "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *places], names=names)

    identity = F.xxhash64("doc_id", "start", "ids_crc32", "doc_tokens")
    dealt = pieces.repartition(groups, identity).sortWithinPartitions(F.desc("length"), identity)
    fields = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return dealt.mapInArrow(pack, f"{fields}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = 2048,
    end_id: int = 1,
    with_ids: bool = False,
) -> DataFrame:
    """All documents as pieces with their places in sequences of at most ``length`` tokens."""
    groups = max(1, -(-docs.count() // GROUP_DOCUMENTS))
    pieces = cut_documents(docs, tokenizer_json(tokenizer), length, end_id, with_ids)
    return pack_pieces(pieces, groups, length)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of ``documents`` lies: one row per piece with its checksum and place."""
    return pack_documents(table(spark, data_dir, "documents"))
