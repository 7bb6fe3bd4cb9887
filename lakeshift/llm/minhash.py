"""Near duplicates by MinHash, with tensored banding.

Two sets agree on a minhash with a probability equal to their similarity. Hash tables need
many keys of several minhashes each; computing all of those apart is most of the work. Here
two small collections of half keys are computed, and every pair of a half key from each forms
the key of one table: ``COLLECTION`` squared tables from twice ``COLLECTION`` half keys.

Two sets meet if they agree on a half key of each collection. At a similarity of 0.8 that fails
for about one pair in 100,000, and the more similar, the rarer. Sets that meet are compared in
full, so no link is false.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.similarity import SLICE_BYTES, link_sets, parity_sketch, set_keys
from lakeshift.llm.staging import staged
from lakeshift.llm.tokens import slices
from lakeshift.llm.words import mix, shingle_sets
from lakeshift.sources.lake import load

#: Half keys in each of the two collections, and minhashes in a half key.
COLLECTION, HASHES = 12, 2

#: One odd factor for each minhash; the elements are well-spread hashes already.
_FACTORS = mix(np.arange(1, 2 * COLLECTION * HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row for each of ``sets``, none of them empty: the smallest element under each factor."""
    elements = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(elements * factor, starts) for factor in _FACTORS], axis=1)


def table_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The keys of each of ``sets``, one for every table."""
    halves = np.zeros((len(sets), 2, COLLECTION), np.uint64)
    for part in np.moveaxis(minhashes(sets).reshape(len(sets), 2, COLLECTION, HASHES), 3, 0):
        halves = mix(halves + part)
    table = np.arange(COLLECTION**2, dtype=np.uint64).reshape(COLLECTION, COLLECTION)
    return mix(halves[:, 0, :, None] + mix(halves[:, 1, None, :] + table)).reshape(len(sets), -1)


def hashed_documents(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, n_shingles, set_id (a hash of the set; null if empty), sketch and signatures, the
    table keys, of every row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(part.column("text"), shingle)
                sizes = np.array([len(s) for s in sets], np.int64)
                keys = np.zeros((len(sets), 0), np.uint64)
                if sizes.any():
                    keys = np.zeros((len(sets), COLLECTION**2), np.uint64)
                    keys[sizes > 0] = table_keys([s for s in sets if len(s)])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(sizes), pa.array(set_keys(sets).view(np.int64), mask=sizes == 0),
                    pa.array([parity_sketch(s) for s in sets], pa.binary()), pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_id", "sketch", "signatures"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id BIGINT, n_shingles BIGINT, set_id BIGINT, sketch BINARY, signatures ARRAY<BIGINT>"))


def minhash_components(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Which documents of ``docs`` (doc_id, text) are linked, directly or through others, by
    shingle sets whose intersection is at least ``percent`` per cent of their union, 80 or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that can be reached) and kept
    (whether that is the document's own) for every row. A text without words links with
    nothing. Rows that share a doc_id count as one document; a row without one takes the
    component of an equal text, or null, and is kept only if no row with an id has an equal
    text. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    rows = staged(hashed_documents(docs, shingle), "minhashes")
    return (link_sets(docs, rows, rows, shingle, percent)
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def minhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of the documents of a lake root that share 80% of their 4-word shingles, and
    the one document kept of each."""
    return minhash_components(load(spark, root, "documents"), shingle=4, percent=80)
