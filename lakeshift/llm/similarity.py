"""Documents whose word shingles overlap, found by partition-and-enumerate signatures.

Two sets that are similar enough differ in at most ``k`` elements, and ``k`` follows from
their sizes. Deal the element domain into more than ``k`` parts: the two sets must then
agree completely on some part. Each set therefore emits one signature for each part, a hash
of its elements there, and only sets that share a signature are compared. No similar pair
can be missed.

Texts that quote the same passage share a signature now and then. A parity sketch, a few bits
for each element, tells nearly all of them apart: sets that differ in ``k`` elements differ
in at most ``k`` bits. Whole sets move and are compared only where sketches allow a link.

Sets of very different sizes are never similar, so signatures are made for bands of sizes:
a set takes part in its own band and in those where a larger partner may lie.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import exp

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.components import connected_components
from lakeshift.llm.staging import staged
from lakeshift.llm.tokens import slices
from lakeshift.llm.words import mix, shingle_sets
from lakeshift.sources.lake import load

#: Largest size over smallest size in a band.
BAND = 1.3

#: Bytes of text turned into shingles at once.
SLICE_BYTES = 2 << 20

#: Sets, and elements of sets, that one comparison task holds for each of its two blocks.
BLOCK_SETS, BLOCK_ELEMENTS = 128, 1_000_000

#: Sketches that one task compares for each of its two blocks.
BLOCK_SKETCHES = 512

#: Bits of the filter that spares most texts a second hashing (1 MB, whatever the corpus).
FILTER_BITS = 1 << 23


@lru_cache(maxsize=8)
def bands(percent: int) -> list[tuple[int, int]]:
    """(smallest size, parts) of each band, for a similarity of ``percent`` per cent.

    The parts exceed the largest difference within the band by enough to leave, besides the
    parts that are likely to be empty, at least one on which a similar pair agrees. For a low
    similarity no number of parts does; signatures() then counts empty parts too.
    """
    found, low = [], 1
    while low < 1 << 40:
        high = max(low, int(low * BAND))
        differ = (100 - percent) * 2 * high // (100 + percent)
        parts, smallest = differ + 1, max(1, low * percent // 100)
        while differ and parts < 2 * differ + 4 and parts - differ <= 1.3 * parts * exp(-smallest / parts) + (differ > 3):
            parts += max(1, parts // 64)
        found.append((low, parts if differ else 0))
        low = high + 1
    return found


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of one set of sorted 64-bit hashes.

    Empty parts give no signature unless there are so many of them that a similar pair might
    agree on nothing else.
    """
    size, table = len(elements), bands(percent)
    if not size:
        return np.zeros(0, np.uint64)
    values, found = mix(elements + np.uint64(1)), []
    first = bisect_right(table, (size, 1 << 62)) - 1
    last = bisect_right(table, (size * 100 // percent, 1 << 62)) - 1
    for band in range(first, last + 1):
        low, parts = table[band]
        if not parts:
            continue  # only equal sets are similar here
        part = ((elements >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        used, sums = part[starts], np.add.reduceat(values, starts)
        differ = (100 - percent) * 2 * max(low, int(low * BAND)) // (100 + percent)
        if len(used) <= differ:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), used)
            used, sums = np.concatenate((used, empty)), np.concatenate((sums, np.zeros(len(empty), np.uint64)))
        found.append(mix(sums + mix(used + np.uint64(band << 40))))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def parity_sketch(elements: np.ndarray) -> bytes:
    """For each of two to four bits an element, whether an odd number of elements fall there."""
    bits = max(64, 2 << (max(1, len(elements)) - 1).bit_length())
    slots = (elements & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=bits) & 1, bitorder="little").tobytes()


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each set: equal sets have equal ones."""
    return mix(np.array([mix(s).sum() for s in sets], np.uint64) + np.array([len(s) for s in sets], np.uint64))


def document_sets(docs: DataFrame, shingle: int, percent: int, signed: bool = True) -> DataFrame:
    """doc_id, n_shingles, set_id (a hash of the set; null if empty), sketch and signatures,
    which are null unless ``signed``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(part.column("text"), shingle)
                keys = set_keys(sets)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys.view(np.int64), mask=np.array([not len(s) for s in sets])),
                    pa.array([parity_sketch(s) for s in sets], pa.binary()),
                    pa.array([signatures(s, percent).view(np.int64) if signed else None for s in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_id", "sketch", "signatures"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id BIGINT, n_shingles BIGINT, set_id BIGINT, sketch BINARY, signatures ARRAY<BIGINT>"))


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each (signature, id) of a sorted partition to the first id with its signature.

    A signature may reach over into the next partition: the first id of the partition and
    that of its last signature come out unlinked as well, to be joined up afterwards.
    """
    names, last = ["signature", "first", "other"], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids = (batch.column(c).to_numpy() for c in ("signature", "id"))
        if last is None:
            yield pa.RecordBatch.from_arrays([pa.array(keys[:1]), pa.array(ids[:1]), pa.nulls(1, pa.int64())], names=names)
            last = keys[0], ids[0]
        keys, ids = np.append(last[0], keys), np.append(last[1], ids)
        starts = np.maximum.accumulate(np.where(np.diff(keys, prepend=keys[0] - 1) != 0, np.arange(len(keys)), 0))
        firsts = ids[starts]
        linked = firsts != ids
        yield pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (keys, firsts, ids)], names=names)
        last = keys[-1], firsts[-1]
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([last[0]]), pa.array([last[1]]), pa.nulls(1, pa.int64())], names=names)


def shared_signatures(sets: DataFrame) -> DataFrame:
    """(signature, first, other): each id of ``sets`` (id, signatures) linked to one id with
    the same signature. Ranges over signature and id split signatures of any frequency."""
    rows = (sets.select(F.explode("signatures").alias("signature"), "id")
            .repartitionByRange("signature", "id").sortWithinPartitions("signature", "id"))
    found = staged(rows.mapInArrow(_stars, "signature BIGINT, first BIGINT, other BIGINT"), "shared-signatures")
    ends = (found.where("other IS NULL")
            .select("signature", F.min("first").over(Window.partitionBy("signature")).alias("first"), F.col("first").alias("other")))
    return found.where("other IS NOT NULL").unionByName(ends.where("first != other"))


def _spanning(ids: np.ndarray, blocks: np.ndarray, linked: Callable[[int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links, as two arrays of ids, that connect what ``linked`` connects: it tells for one
    position which others it is similar to. Of several blocks, only different ones are
    compared: each block meets itself elsewhere."""
    apart, left = bool((blocks != blocks[0]).any()), np.ones(len(ids), bool)
    firsts, others = [], []
    while left.any():
        reached = [int(np.argmax(left))]
        left[reached[0]] = False
        for node in reached:
            if not left.any():
                break
            new = np.flatnonzero(linked(node) & left & (not apart or blocks != blocks[node]))
            left[new] = False
            reached.extend(new.tolist())
        firsts += [ids[reached[0]]] * (len(reached) - 1)
        others += ids[reached[1:]].tolist()
    return np.array(firsts, np.int64), np.array(others, np.int64)


def maybe_similar(ids: np.ndarray, blocks: np.ndarray, sizes: np.ndarray, sketches: list[bytes],
                  percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets whose sketches don't rule out their similarity."""
    width = min(map(len, sketches)) // 8
    rows = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width)) for s in sketches])
    return _spanning(ids, blocks, lambda i: (
        (100 + percent) * np.bitwise_count(rows ^ rows[i]).sum(axis=1, dtype=np.int64)
        <= (100 - percent) * (sizes + sizes[i])))


def similar_within(ids: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all similar ones among ``sets``."""
    sizes = np.array([len(s) for s in sets], np.int64)
    elements, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[elements] > 1
    column = (np.cumsum(counts > 1) - 1)[elements[shared]]
    owner, n_columns = owner[shared], int((counts > 1).sum())
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common, width = np.zeros((len(sets), len(sets)), np.float64), max(64, (8 << 20) // len(sets))
    for at in range(0, n_columns, width):
        a, b = np.searchsorted(column, (at, at + width))
        there = np.zeros((len(sets), min(width, n_columns - at)), np.float32)
        there[owner[a:b], column[a:b] - at] = 1
        common += there @ there.T
    return _spanning(ids, blocks, lambda i: (100 + percent) * common[i] >= percent * (sizes + sizes[i]))


def _blocks(of: Column, most: int) -> Column:
    """The blocks that the sets of a unit need, as far as ``of`` holds."""
    elements = F.coalesce(F.sum(F.when(of, F.col("n_shingles"))), F.lit(0))
    return F.greatest(F.ceil(F.count_if(of) / most), F.ceil(elements / BLOCK_ELEMENTS)).cast("int")


def _tasks(members: DataFrame, most: int) -> DataFrame:
    """Deal ``members`` (unit, id, n_shingles, left) into comparison tasks: (unit, low, high, block,
    id). Within a unit, those ``left`` meet each other and all others; the others, which are
    linked already, don't meet among themselves. A unit of more than ``most`` or of large sets
    is split into blocks, and every two blocks that must meet do so once."""
    left, one = F.col("left"), F.col("n") == 1
    sizes = members.groupBy("unit").agg(_blocks(F.lit(True), most).alias("n"), _blocks(left, most).alias("n_left"),
                                        F.greatest(_blocks(~left, most), F.lit(1)).alias("n_others"))
    at = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    return (members.join(sizes.where("n_left > 0"), "unit")
            .withColumn("block", F.when(one, 0).when(left, at("n_left")).otherwise(F.col("n_left") + at("n_others")))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.when(one, 0).when(left, F.col("n_left") + F.col("n_others") - 1).otherwise(F.col("n_left") - 1))))
            .select("unit", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "id"))


def _stars_of(links: DataFrame) -> DataFrame:
    """``links`` (unit, id) as members of their unit, with the unit's own set as the one left."""
    return links.unionByName(links.select("unit", F.col("unit").alias("id"))).distinct().withColumn("left", F.col("unit") == F.col("id"))


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from a partition sorted by ``keys``, about a batch at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[-1] for k in keys]
        same = np.logical_and.reduce([pc.equal(batch.column(k), v).to_numpy(zero_copy_only=False) for k, v in zip(keys, last, strict=True)])
        start = int(np.argmax(same))
        if start or (held and any(held[-1].column(k)[-1] != v for k, v in zip(keys, last, strict=True))):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _sketch_links(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """(first, other): links between ``members`` (unit, id, left) that may be similar by their
    sketches."""
    keys = ["unit", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, keys):
            ids, blocks, sizes = (table.column(c).to_numpy() for c in ("id", "block", "n_shingles"))
            sketches = table.column("sketch").to_pylist()
            new = np.logical_or.reduce([np.diff(table.column(k).to_numpy(), prepend=0) != 0 for k in keys])
            new[0] = True
            starts = np.flatnonzero(new).tolist()
            found = [maybe_similar(ids[a:b], blocks[a:b], sizes[a:b], sketches[a:b], percent)
                     for a, b in zip(starts, [*starts[1:], len(ids)], strict=True) if b - a > 1]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["first", "other"])

    tasks = _tasks(members.join(classes.select("id", "n_shingles"), "id"), BLOCK_SKETCHES)
    return (tasks.join(classes.select("id", "n_shingles", "sketch"), "id")
            .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "first BIGINT, other BIGINT").distinct())


def possible_links(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """(first, other): links that connect all sets that share a signature and may be similar by
    their sketches. ``pairs`` comes from shared_signatures.

    Every set is compared with the first ones of its signatures. That links nearly all that
    belongs together; only signatures whose sets are still apart are compared throughout, those
    with the same members once.
    """
    stars = _stars_of(pairs.select(F.col("first").alias("unit"), F.col("other").alias("id")))
    direct = staged(_sketch_links(stars, classes, percent), "direct-links")
    linked = staged(connected_components(direct), "linked")
    of = lambda column: linked.select(F.col("id").alias(column), F.col("component").alias(f"{column}_component"))
    known = lambda column: F.coalesce(f"{column}_component", column)
    placed = (pairs.join(of("other"), "other", "left").join(of("first"), "first", "left")
              .select("signature", "first", "other", (known("first") != known("other")).alias("apart")))
    groups = (placed.groupBy("signature").agg(F.min("first").alias("first"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("other")).alias("all"), F.max("apart").alias("apart"))
              .where("apart").groupBy("first", "n", "all").agg(F.min("signature").alias("signature")))
    chosen = staged(placed.join(groups.select("signature"), "signature", "left_semi"), "signatures-apart")
    members = (chosen.select(F.col("signature").alias("unit"), F.col("other").alias("id"), F.col("apart").alias("left"))
               .unionByName(chosen.select(F.col("signature").alias("unit"), F.col("first").alias("id"), F.lit(False).alias("left"))).distinct())
    return direct.unionByName(_sketch_links(members, classes, percent))


def _sets_of(docs: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """(id, elements) of the documents in ``ids``, and of a few more.

    A bit map of fixed size keeps most other texts from being hashed again; the join that
    follows drops the rest.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1
    maps = (ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("n"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in maps:
        wanted[(row.n - 1) * len(row.bits):row.n * len(row.bits)] = np.frombuffer(row.bits, np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("slot").to_numpy() - 1
            batch = batch.filter(pa.array((wanted[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))
            for part in slices(batch, "text", SLICE_BYTES):
                sets = [s.tobytes() for s in shingle_sets(part.column("text"), shingle)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], names=["id", "elements"])

    return (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), "text")
            .select("id", "text", slot.alias("slot")).mapInArrow(run, "id BIGINT, elements BINARY"))


def link_sets(docs: DataFrame, rows: DataFrame, signed: DataFrame, shingle: int, percent: int) -> DataFrame:
    """doc_id, n_shingles and component_id of ``rows``: the sets of ``docs`` (doc_id, text), as
    document_sets describes them. Those that share a signature are compared in full; signatures
    are read from ``signed``, once.

    component_id is the smallest doc_id that links of at least ``percent`` per cent reach. Equal
    sets are one class, compared once whatever the number of copies.
    """
    def classes_of(rows: DataFrame, column: str) -> DataFrame:
        return (rows.where("set_id IS NOT NULL").groupBy("set_id", "n_shingles")
                .agg(F.min("doc_id").alias("id"), F.min_by(column, "doc_id").alias(column)))

    pairs = shared_signatures(classes_of(signed, "signatures").where("id IS NOT NULL").select("id", "signatures"))
    classes = staged(classes_of(rows, "sketch"), "classes")
    near = connected_components(possible_links(pairs, classes, percent))
    members = staged(near.join(classes, "id").select(F.col("component").alias("unit"), "id", "n_shingles"), "candidates")
    sets = staged(_sets_of(docs, members, shingle).join(members.select("id"), "id", "left_semi"), "sets")

    def compare(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(e, np.uint64) for e in table.column("elements").to_pylist()]
        found = similar_within(table.column("id").to_numpy(), table.column("block").to_numpy(), sets, percent)
        return pa.table(dict(zip(("first", "other"), found, strict=True)))

    def compared(members: DataFrame) -> DataFrame:
        return (_tasks(members, BLOCK_SETS).join(sets, "id").groupBy("unit", "low", "high")
                .applyInArrow(compare, "first BIGINT, other BIGINT"))

    direct = staged(compared(members.withColumn("left", F.col("unit") == F.col("id"))), "links-to-first")
    linked = connected_components(direct).select("id", "component")
    split = members.groupBy("unit").agg(_blocks(F.lit(True), BLOCK_SETS).alias("n")).where("n > 1")  # others were compared throughout
    apart = (members.join(split, "unit", "left_semi").join(linked, "id", "left")
             .withColumn("left", F.coalesce("component", "id") != F.col("unit")).drop("component"))
    linked = connected_components(direct.unionByName(compared(staged(apart, "sets-apart"))))
    lowest = (classes.select("set_id", "n_shingles", "id").join(linked, "id", "left")
              .select("set_id", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    return (rows.select("doc_id", "n_shingles", "set_id").join(lowest, ["set_id", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_documents(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Which documents of ``docs`` (doc_id, text) are linked, directly or through others, by
    shingle sets whose intersection is at least ``percent`` per cent of their union.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that can be reached, for
    every row. A text without words links with nothing. Rows that share a doc_id count as one
    document; a row without one takes the component of an equal text, or null. Other columns
    are ignored.
    """
    docs = docs.select("doc_id", "text")
    rows = staged(document_sets(docs, shingle, percent, signed=False), "shingle-sets")
    return link_sets(docs, rows, document_sets(docs, shingle, percent), shingle, percent)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of the documents of a lake root that share 85% of their 4-word shingles."""
    return similar_documents(load(spark, root, "documents"), shingle=4, percent=85)
