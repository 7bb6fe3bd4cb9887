"""A manifest that proves which documents a data set holds: one hash tree over all of them.

Every document is a leaf. The leaves of a source form a tree, and the roots of all sources
another one above. A proof is the list of hashes beside the way from a leaf to the root.

Trees are built and proven in superblocks of consecutive nodes. On the way up, each superblock
is reduced to one node, until one is left of every tree. On the way down, the nodes of a
superblock meet the nodes beside its way to the root, which lie outside of it: one task reduces
the block again, joins both parts of every proof and folds it. A tree of any size is thus
worked on in blocks of the same size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.staging import staged
from lakeshift.sources.lake import load

#: Children of a node, and levels that are reduced within a superblock of 4096 nodes.
FAN_OUT, LEVELS = 16, 3

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: One step of a way to the root: the hashes of a run of siblings, and the place of the way's own
#: node among them.
Step = tuple[list[str], int]

OUTER = "array<struct<run: array<string>, at: int>>"


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(*fields: Column) -> Column:
    """The hash of a document: each field as its length in bytes and its value, or ``-``."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _levels(size: int, most: int) -> int:
    """The levels above ``size`` nodes until one remains, but no more than ``most``."""
    return next((n for n in range(most) if FAN_OUT**n >= size), most)


def with_positions(nodes: DataFrame, order: list[Column]) -> DataFrame:
    """``nodes`` (tree, ...) with ``position``, counted from 0 in each tree by ``order``, and
    ``size``, the nodes of the tree.

    Ranges over tree and order split a tree of any size. Each range counts its own rows, and
    the counts of the ranges before it are added.
    """
    rows = staged(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("place", F.monotonically_increasing_id()), "ordered-nodes")
    rows = rows.withColumn("range", F.shiftright("place", 33))
    ranges = rows.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(ranges, ["tree", "range"]).withColumn("position", F.col("place") + F.col("shift")).drop("range", "shift", "place")


def reduced(hashes: list[str], levels: int) -> list[list[str]]:
    """The ``hashes`` and the levels above them."""
    found = [hashes]
    for _ in range(levels):
        found.append([digest(found[-1][at:at + FAN_OUT]) for at in range(0, len(found[-1]), FAN_OUT)])
    return found


def ways_up(hashes: list[str], levels: int, outer: list[Step]) -> Iterator[list[Step]]:
    """For each node of a superblock, the runs on its way to the root: those inside, then the
    ``outer`` ones."""
    inside = reduced(hashes, levels)[:-1]
    for at in range(len(hashes)):
        yield [(level[(place := at // FAN_OUT**n) // FAN_OUT * FAN_OUT:][:FAN_OUT], place % FAN_OUT)
               for n, level in enumerate(inside)] + outer


def fold(node: str, way: list[Step]) -> str:
    """The root that follows from a node and the nodes beside its way."""
    for run, at in way:
        node = digest([*run[:at], node, *run[at + 1:]])
    return node


def _superblock(levels: int) -> Column:
    return F.floor(F.col("position") / FAN_OUT**levels).alias("superblock")


def climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` (tree, position, size, hash) and the tops of their superblocks of ``levels``, time
    after time, until one node is left of each tree."""
    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        tree, position, size = block[["tree", "position", "size"]].iloc[0]
        hashes = block.sort_values("position")["hash"].tolist()
        return pd.DataFrame({"tree": [tree], "position": [position // FAN_OUT**levels], "size": [-(-size // FAN_OUT**levels)],
                             "hash": reduced(hashes, _levels(size, levels))[-1]})

    found = [nodes]
    while len(found) == 1 or not found[-1].where("size > 1").isEmpty():
        found.append(staged(found[-1].select("tree", "position", "size", "hash").groupBy("tree", _superblock(levels))
                            .applyInPandas(reduce, "tree STRING, position BIGINT, size BIGINT, hash STRING"), "superblock-tops"))
    return found


def descend(trees: list[DataFrame], outer: DataFrame, levels: int,
            work: Callable[[pd.DataFrame, Iterator[list[Step]]], pd.DataFrame], schema: str) -> DataFrame:
    """Bring the nodes of each superblock together with what lies outside of it, from the tops
    of the trees down, and apply ``work`` to the lowest blocks and the ways up of their nodes.

    ``trees`` comes from climb(); ``outer`` (tree, position, outer) has the ways up from there.
    """
    def exchange(lowest: bool):
        def run(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values("position")
            beyond = [(list(step["run"]), int(step["at"])) for step in top["outer"].iloc[0]]
            ways = ways_up(block["hash"].tolist(), _levels(int(block["size"].iloc[0]), levels), beyond)
            return work(block, ways) if lowest else block[["tree", "position"]].assign(
                outer=[[{"run": run, "at": at} for run, at in way] for way in ways])
        return run

    for nodes in trees[-2::-1]:
        lowest = nodes is trees[0]
        outer = (nodes.groupBy("tree", _superblock(levels)).cogroup(outer.groupBy("tree", F.col("position").alias("superblock")))
                 .applyInPandas(exchange(lowest), schema if lowest else f"tree STRING, position BIGINT, outer {OUTER}"))
    return outer


def manifest(docs: DataFrame, found: Column, levels: int = LEVELS) -> DataFrame:
    """The hash tree over ``docs`` (doc_id, source, lang, n_chars, text), and whether a copy of
    each document, whose text is ``found``, still proves to belong to it.

    Returns, for every row: doc_id; leaf, subroot and root, the hashes of the document, its
    source and the whole; proof_sha256, a checksum of the hashes beside its way up;
    folded_root, which follows from the copy and those hashes; and verified, whether it equals
    the root. Leaves ascend by doc_id, null first, in trees by source, null first; rows that
    share a doc_id by their hash. Repeated rows are leaves of their own. Other columns are
    ignored, and an empty table gives an empty manifest. One task works on superblocks of
    ``levels`` levels.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))  # a null source sorts before an empty one
    fields = [F.col(name) for name in FIELDS]
    leaves = staged(docs.select(tree.alias("tree"), F.col("doc_id").cast("long"), leaf_hash(*fields).alias("hash"),
                                F.when(~found.eqNullSafe(F.col("text")), leaf_hash(*fields[:-1], found)).alias("copy"),
                                F.monotonically_increasing_id().alias("row")), "leaves")
    trees = climb(with_positions(leaves, ["doc_id", "hash", "row"]), levels)
    subroots = with_positions(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash"), ["source"])
    above = climb(subroots, levels)
    top = above[-1].first()
    root, depth = (top["hash"], _levels(subroots.count(), 64)) if top else ("", 0)

    def place(block: pd.DataFrame, ways: Iterator[list[Step]]) -> pd.DataFrame:
        return pd.DataFrame({"tree": block["source"], "position": 0, "outer": [[{"run": run, "at": at} for run, at in way] for way in ways]})

    def prove(block: pd.DataFrame, ways: Iterator[list[Step]]) -> pd.DataFrame:
        rows, subroot = [], None
        for doc_id, leaf, copy, way in zip(block["doc_id"], block["hash"], block["copy"], ways, strict=True):
            subroot = subroot or fold(leaf, way[:len(way) - depth])
            folded = fold(copy or leaf, way)
            beside = [node for run, at in way for node in run[:at] + run[at + 1:]]
            rows.append((None if pd.isna(doc_id) else int(doc_id), leaf, subroot, root, digest(beside), folded, folded == root))
        return pd.DataFrame(rows, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]).astype({"doc_id": "Int64"})

    ends = above[-1].select("tree", "position", F.array().cast(OUTER).alias("outer"))
    outer = staged(descend(above, ends, levels, place, f"tree STRING, position BIGINT, outer {OUTER}"), "ways-to-the-root")
    return descend(trees, outer, levels, prove, "doc_id BIGINT, leaf STRING, subroot STRING, root STRING, proof_sha256 STRING, folded_root STRING, verified BOOLEAN")


def audited(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The manifest of ``docs``, checked against a copy in which one text in five,
    by a checksum of its id, has lost its capital letters."""
    text = F.col("text")
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return manifest(docs, F.when(changed, lowered).otherwise(text), levels)


def audited_documents(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of a lake root's documents and what it finds in a partly changed copy."""
    return audited(load(spark, root, "documents"))
