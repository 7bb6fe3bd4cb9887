"""Packing documents into training sequences of a fixed length, best fit first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.staging import staged
from lakeshift.llm.tokens import encode_texts, slices, vocabulary_file
from lakeshift.sources.lake import load

#: Sequences that one task packs. Each task leaves about one sequence half full, so more
#: of them waste less; the number of tasks follows the tokens.
SEQUENCES_PER_TASK = 2048


#: Bytes of text that one task encodes at once; bounds its working memory.
SLICE_BYTES = 1 << 20

#: Placed pieces that one task copies out at once.
PIECES_AT_ONCE = 1024


class OpenWindows:
    """The windows that still have room, in a segment tree indexed by remaining capacity.

    A leaf is a capacity and counts the windows that have it; an inner node counts those
    below it. The tightest window for a piece is the first counted leaf at or right of the
    piece's length, found on one way up and down the tree.
    """

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.counts = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the (window, room) with the least room for ``length``."""
        counts, node = self.counts, length + self.size
        if not counts[node]:
            while node > 1 and (node & 1 or not counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if counts[2 * node] else 2 * node + 1
        room = node - self.size
        self._count(room, -1)
        return self.windows[room].pop(), room

    def _count(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.counts[node] += by
            node >>= 1


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """(window number, offset) of each piece; ``lengths`` come in descending order."""
    tree, numbers, offsets, n = OpenWindows(window), [], [], 0
    for length in lengths:
        number, room = tree.take(length) or (n, window)
        n += number == n
        numbers.append(number)
        offsets.append(window - room)
        if room > length:
            tree.add(number, room - length)
    return numbers, offsets


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and cut it into pieces: full windows
    first, then the rest.

    Returns doc_id, start (the document's ids before the piece), length, doc_tokens and ids
    (little-endian 32-bit numbers). A null or empty text is one piece, its end id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, bounds = encode_texts(part.column("text"), tokenizer_path, end_id)
                sizes = np.diff(bounds)
                pieces = -(-sizes // window)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(sizes[doc] - start, window)
                ends = np.concatenate(([0], np.cumsum(length))) * 4
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(doc), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(sizes[doc]), data.cast(pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"))


def place(pieces: pa.Table, window: int, first: int) -> Iterator[pa.RecordBatch]:
    """``pieces`` with sequence_id, counted from ``first``, and offset, in that order.

    Only row numbers are sorted; the pieces with their ids are copied a few at a time.
    """
    order = pc.sort_indices(pieces, [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
    numbers, offsets = map(np.array, best_fit(pieces.column("length").take(order).to_pylist(), window))
    placed = np.lexsort((offsets, numbers))
    for at in range(0, len(placed), PIECES_AT_ONCE):
        some = placed[at:at + PIECES_AT_ONCE]
        yield from (pieces.take(order.take(pa.array(some)))
                    .append_column("sequence_id", pa.array(numbers[some] + first, pa.int64()))
                    .append_column("offset", pa.array(offsets[some], pa.int64())).to_batches())


def pack(pieces: DataFrame, window: int, sequences_per_task: int = SEQUENCES_PER_TASK) -> DataFrame:
    """``pieces`` (doc_id, start, length of 1 to ``window``, any more columns) with
    sequence_id and offset: best-fit decreasing, run by many tasks on a share each.

    Pieces are dealt out in turn, whatever their document, so no document or source makes a
    task large. No sequence holds more than ``window`` ids and none has a gap before its end.
    The pieces of a sequence come one after the other, in its order.
    """
    pieces = staged(pieces, "pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, round(total / (window * sequences_per_task)))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(found).combine_chunks() if (found := list(batches)) else None
        del found
        if table is not None and table.num_rows:
            yield from place(table, window, TaskContext.get().partitionId() << 32)

    schema = pieces.drop("sequence_id", "offset")
    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.schema)
    return schema.repartition(tasks).mapInArrow(fill, f"{out}, sequence_id BIGINT, offset BIGINT")


def pack_corpus(docs: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = 4096) -> DataFrame:
    """The texts of ``docs`` as sequences of at most ``window`` ids, one row for each piece of a
    text: doc_id, start, length, ids_crc32, doc_tokens, ids, sequence_id, offset.

    ``ids`` are little-endian 32-bit numbers and ``ids_crc32`` is their checksum. The ids of a
    sequence's pieces, joined in order of offset, are the sequence; the rest of it is padding.
    """
    pieces = cut_documents(docs, tokenizer_path, end_id, window)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "ids"), window)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where all documents of a lake root lie in sequences of 4096 tokens, with checksums of their ids."""
    return pack_corpus(load(spark, root, "documents"), vocabulary_file("word_bpe_49k.json")).drop("ids")
