"""Token id files: whole documents as blocks of ids, transposed into byte or bit planes.

Ids of a vocabulary of tens of thousands of entries leave most high bits of a 32-bit number
at zero. Transposing a block puts equal-ranking bits or bytes side by side, where zstandard
finds them; planes of zeros shrink to a few bytes.

A token table is a Parquet dataset with one row per chunk. A chunk holds whole documents.
Its ids are cut into blocks of ``BLOCK_IDS``, each stored plane by plane in ``payload``;
``plane_bytes`` says where each plane ends. The other columns are the chunk index: reading
them alone finds the chunk of a document without touching any payload.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.staging import shared_folder
from lakeshift.llm.tokens import encode_texts, slices, vocabulary_file
from lakeshift.sources.lake import load

#: Ids that are transposed together.
BLOCK_IDS = 1 << 16

CHUNKS = ("shard INT, chunk INT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, doc_tokens ARRAY<BIGINT>, "
          "plane_bytes ARRAY<INT>, payload BINARY")


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The planes of one block of ids: 4 of bytes, or 32 of bits, lowest first."""
    data = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    if not bits:
        return [np.ascontiguousarray(data[:, i]).tobytes() for i in range(4)]
    spread = np.unpackbits(data, axis=1, bitorder="little")
    return [np.packbits(spread[:, i], bitorder="little").tobytes() for i in range(32)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of a block from its planes, of either kind."""
    if len(planes) == 4:
        return np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1).reshape(-1).view("<u4")
    spread = np.stack([np.unpackbits(np.frombuffer(p, np.uint8), count=n, bitorder="little") for p in planes], axis=1)
    return np.packbits(spread, axis=1, bitorder="little").reshape(-1).view("<u4")


def pack_ids(ids: np.ndarray, bits: bool = False, level: int = 1) -> tuple[list[int], bytes]:
    """(plane_bytes, payload) of one chunk's ids."""
    squeeze = zstandard.ZstdCompressor(level=level).compress
    planes = [squeeze(plane) for at in range(0, len(ids), BLOCK_IDS)
              for plane in to_planes(ids[at:at + BLOCK_IDS], bits)]
    return [len(p) for p in planes], b"".join(planes)


def unpack_ids(n_ids: int, plane_bytes: list[int], payload: bytes) -> np.ndarray:
    """The ids that ``pack_ids`` stored."""
    if not n_ids:
        return np.zeros(0, dtype="<u4")
    n_blocks = -(-n_ids // BLOCK_IDS)
    per_block = len(plane_bytes) // n_blocks
    expand, ends = zstandard.ZstdDecompressor().decompress, np.cumsum([0, *plane_bytes])
    planes = [expand(payload[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return np.concatenate([
        from_planes(planes[i * per_block:(i + 1) * per_block], min(BLOCK_IDS, n_ids - i * BLOCK_IDS))
        for i in range(n_blocks)])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      bits: bool = False) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids to ``path``.

    Shards, the chunks in a shard and the documents in a chunk follow ascending doc_id.
    A null doc_id sorts first, rows that share a doc_id by a hash of their text, so that no
    key is too large for the range partitioning. A null or empty text is its end id alone.
    Other columns are ignored; an empty table gives an empty dataset.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = encode_texts(part.column("text"), tokenizer_path, end_id)
                sizes, payload = pack_ids(ids, bits)
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard], pa.int32()), pa.array([chunk], pa.int32()), pa.array([len(ids)], pa.int64()),
                    pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.diff(bounds).tolist()], pa.list_(pa.int64())),
                    pa.array([sizes], pa.list_(pa.int32())), pa.array([payload], pa.binary())],
                    names=["shard", "chunk", "n_ids", "doc_ids", "doc_tokens", "plane_bytes", "payload"])
                chunk += 1

    (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
         .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
         .select("doc_id", "text").mapInArrow(encode, CHUNKS)
         .write.option("compression", "uncompressed").parquet(path))


def chunk_starts(chunks: DataFrame) -> DataFrame:
    """(shard, chunk, chunk_start): ids before each chunk, from the index columns alone.

    Sums run inside a shard and over one row per shard, never over all chunks at once.
    """
    index = chunks.select("shard", "chunk", "n_ids")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (index.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
              .select("shard", F.coalesce(F.sum("shard_ids").over(before), F.lit(0)).alias("shard_start")))
    inside = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return (index.withColumn("inside", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)))
            .join(shards, "shard")
            .select("shard", "chunk", (F.col("shard_start") + F.col("inside")).alias("chunk_start")))


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """Every document of a token table: doc_id, start (ids of all documents before it),
    n_tokens, ids_crc32, and with ``keep_ids`` the ids as little-endian 32-bit numbers."""
    chunks = spark.read.schema(CHUNKS).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = unpack_ids(row["n_ids"], row["plane_bytes"], row["payload"]).tobytes()
                ends = np.cumsum([0, *row["doc_tokens"]]).tolist()
                texts = [data[4 * a:4 * b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                n = len(texts)
                columns = {"shard": pa.array([row["shard"]] * n, pa.int32()), "chunk": pa.array([row["chunk"]] * n, pa.int32()),
                           "doc_id": pa.array(row["doc_ids"], pa.int64()), "inside": pa.array(ends[:-1], pa.int64()),
                           "n_tokens": pa.array(row["doc_tokens"], pa.int64()),
                           "ids_crc32": pa.array([zlib.crc32(t) for t in texts], pa.int64())}
                if keep_ids:
                    columns["ids"] = pa.array(texts, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = ("shard INT, chunk INT, doc_id BIGINT, inside BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
              + ", ids BINARY" * keep_ids)
    found = (chunks.select("shard", "chunk", "n_ids", "doc_ids", "doc_tokens", "plane_bytes", "payload")
             .mapInArrow(decode, schema).join(chunk_starts(chunks), ["shard", "chunk"]))
    return found.select("doc_id", (F.col("chunk_start") + F.col("inside")).alias("start"), "n_tokens",
                        "ids_crc32", *["ids"] * keep_ids)


def token_file_round_trip(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the ids of every document of a lake root to token files and report what the
    files hold: doc_id, start, n_tokens, ids_crc32."""
    path = shared_folder(spark, "token-files")
    write_token_files(load(spark, root, "documents"), path, tokenizer_path or vocabulary_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path, keep_ids=False)
