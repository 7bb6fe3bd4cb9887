"""Importance resampling: drawing the documents that read most like a target corpus.

Each text is a bag of hashed word n-grams. A bucket's gain is the logarithm of how much more
frequent it is in the target than in the whole corpus; the gains form one short array, and a
document's weight is the sum over its n-grams. Random noise is added to the weight, so that
taking the highest scores is a weighted draw without replacement.

The highest scores are ranked by parallel sorting with regular sampling. Every partition is
sorted where it lies and written as a run. Rows at regular places of all runs give splitters,
which cut the scores into segments of about equal size. The rows of a segment are exchanged
and merged in one task, and the sizes of the segments before it give their exact ranks.
Segments beyond the draw stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.staging import staged
from lakeshift.llm.tokens import slices
from lakeshift.sources.lake import load

#: Buckets of the hashed n-grams, and the words of the longest.
BUCKETS, LONGEST = 10_000, 3

#: Bytes of text taken apart at once.
SLICE_BYTES = 2 << 20

#: Sampled rows for each segment; the driver sees this many keys for every shuffle partition.
SAMPLES = 32

ORDER = ["falling", "tie", "place"]


@lru_cache(maxsize=4096)
def _moved_on(n: int) -> np.ndarray:
    """What each byte of a checksum turns into when ``n`` more bytes follow, before those count."""
    zeros = bytes(n)
    still = crc32(zeros)
    bits = [crc32(zeros, 1 << i) ^ still for i in range(32)]
    table = np.zeros((4, 256), np.uint32)
    for i, bit in enumerate(bits):
        at = np.arange(256) >> (i % 8) & 1 == 1
        table[i // 8, at] ^= np.uint32(bit)
    return table


class _Appender:
    """Checksums of joined texts from the checksums of their parts."""

    def __init__(self, lengths: np.ndarray):
        different, self.which = np.unique(lengths, return_inverse=True)
        self.tables = np.stack([_moved_on(int(n)) for n in different])

    def __call__(self, before: np.ndarray, after: np.ndarray, first: int) -> np.ndarray:
        """The checksums of each ``before`` followed by ``after``, whose lengths are those given
        from number ``first`` on."""
        which = self.which[first:first + len(after)]
        for i in range(4):
            after = after ^ self.tables[which, i, before >> np.uint32(8 * i) & np.uint32(255)]
        return after


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The number of words of each text and, for runs of one, two and three words, the number of
    the text that each run lies in and the run's bucket.

    Words are runs of digits, ASCII letters in lower case and all characters beyond ASCII. A
    bucket is the checksum of the run, joined by single spaces, modulo BUCKETS.
    """
    plain = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), r"[\x00-/:-@\[-`{-\x7f]+", " ")
    split = pc.split_pattern(pc.ascii_lower(plain), " ")
    filled = pc.greater(pc.binary_length(split.flatten()), 0)
    owner = pc.list_parent_indices(split).filter(filled).to_numpy()
    n_words = np.bincount(owner, minlength=len(texts))
    words = split.flatten().filter(filled).dictionary_encode()
    if not len(words):
        return n_words, []
    codes = words.indices.to_numpy()
    sums = np.array([crc32(word) for word in words.dictionary.cast(pa.large_binary()).to_pylist()], np.uint32)[codes]
    lengths = pc.binary_length(words.dictionary).to_numpy()[codes]
    after_word, after_space = _Appender(lengths), _Appender(lengths + 1)
    spaced = after_word(np.full(len(sums), crc32(b" "), np.uint32), sums, 0)
    runs, found = sums, []
    for n in range(min(LONGEST, len(sums))):
        if n:
            runs = after_space(runs[:-1], spaced[n:], n)
        within = owner[:len(runs)] == owner[n:]
        found.append((owner[n:][within], (runs[within] % np.uint32(BUCKETS)).astype(np.int64)))
    return n_words, found


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of all ``texts`` (text) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                for _, buckets in ngram_buckets(part.column("text"))[1]:
                    counts += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket BIGINT, n BIGINT").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found.bucket.to_numpy(np.int64)] = found.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over that in the
    corpus, one added to every count, rounded down."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([floor(1000 * log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                n_words, found = ngram_buckets(part.column("text"))
                weight = sum((np.bincount(of, gains[buckets], len(part)) for of, buckets in found), np.zeros(len(part)))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(n_words), pa.array(sum(np.maximum(n_words - n, 0) for n in range(LONGEST))),
                    pa.array(weight.astype(np.int64))],
                    names=["doc_id", "n_words", "n_features", "weight"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id BIGINT, n_words BIGINT, n_features BIGINT, weight BIGINT"))


def noise(seed: int) -> Column:
    """A thousand times a Gumbel variable that follows from ``seed`` and doc_id, rounded down."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296)))


def _segments(runs: DataFrame, splitters: np.ndarray) -> DataFrame:
    """``runs`` with the number of splitters at or before each row in ``segment``."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy() for c in ORDER])
            both = np.concatenate((splitters, rows))
            order = np.lexsort(both.T[::-1])
            passed = np.empty(len(both), np.int64)
            passed[order] = np.cumsum(order < len(splitters))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(passed[len(splitters):])], names=[*batch.schema.names, "segment"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in runs.schema)
    return runs.mapInArrow(place, f"{columns}, segment BIGINT")


def ranked(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``scored`` (doc_id, score and others) with ``rank``: 1, 2, 3 ... for the highest scores
    among the ``eligible`` rows, ``percent`` per cent of them, and null for all other rows.

    Ties go to the smaller doc_id; rows without one come last among them. Equal rows are ranked
    one after the other.
    """
    segments = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = scored.withColumns({"out": F.coalesce(~eligible, F.lit(True)), "falling": -F.col("score"), "tie": F.coalesce("doc_id", F.lit(2**63 - 1))})
    runs = staged(keys.sortWithinPartitions("out", "falling", "tie").withColumn("place", F.monotonically_increasing_id()), "runs")
    taking_part = runs.where("NOT out")
    total = taking_part.count()
    drawn, step = percent * total // 100, max(1, total // (SAMPLES * segments))
    if not drawn:
        return runs.select(*scored.columns, F.lit(None).cast("long").alias("rank"))
    run, at = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sample = taking_part.where((at + F.pmod(F.xxhash64(run), F.lit(step))) % step == 0).select(*ORDER).toPandas().sort_values(ORDER)
    cuts = np.arange(1, segments) * len(sample) // segments
    placed = staged(_segments(taking_part, np.unique(sample.to_numpy(np.int64)[cuts], axis=0) if len(sample) else np.zeros((0, 3), np.int64)), "segments")
    sizes = placed.groupBy("segment").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("segment", before.alias("before")))  # one row for each segment
    placed = placed.join(starts, "segment")
    inside = F.row_number().over(Window.partitionBy("segment").orderBy(*ORDER))
    reached = placed.where(F.col("before") < drawn).withColumn("rank", F.col("before") + inside)
    rest = placed.where(F.col("before") >= drawn).unionByName(runs.where("out"), allowMissingColumns=True)
    return (reached.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(rest, allowMissingColumns=True)
            .select(*scored.columns, "rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` per cent of the documents of ``docs`` (doc_id, text) with at least
    ``least_words`` words, those like the texts of ``target`` (text) most readily.

    Returns doc_id, n_features, weight, score and rank for every row; the rank is null where the
    document isn't drawn. A null text counts as empty and weighs 0. Rows that share a doc_id
    share their noise. Other columns are ignored. Reruns agree.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = weigh(docs, gains).withColumn("score", F.col("weight") + noise(seed))
    return ranked(scored, F.col("n_words") >= least_words, percent).select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a twentieth of the documents of a lake root, weighted towards its ``benchmark``
    texts."""
    return resample(load(spark, root, "documents"), load(spark, root, "benchmark"))
