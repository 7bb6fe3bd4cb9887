"""Exact search for the vectors with the highest inner products, in three phases.

The components are cut into lists. A pair's score is the sum of its partial scores, one for
each list.

1. Every block of candidates names, for each query, the best entries of each list, and their
   exact scores. The k-th best of all of these is a cutoff that the true result reaches.
2. A pair that reaches the cutoff has, in some list, at least an even share of it. Only such
   entries are collected.
3. Their remaining partial scores are added, and those that reach the cutoff are ranked.

Nothing that could belong to the result is left out, whatever the vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.staging import staged
from lakeshift.sources.lake import load

#: Vectors in a block of candidates, and queries that meet it at once.
CANDIDATES, QUERIES = 4096, 512

#: Lists that the components are cut into.
LISTS = 4

ENTRIES = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def quantized(vector: str, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null where the vector or a component is
    null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(vectors: pa.Array | pa.ChunkedArray, n: int) -> np.ndarray:
    flat = np.concatenate([c.flatten().to_numpy() for c in (vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors])])
    return flat.reshape(n, -1)


def _partial_scores(queries: np.ndarray, candidates: np.ndarray) -> list[np.ndarray]:
    """The scores of all pairs in each list: floats where they hold every sum exactly."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float64 if largest < 2**53 else np.int64
    return [(q.astype(kind) @ c.astype(kind).T).astype(np.int64)
            for q, c in zip(np.array_split(queries, LISTS, axis=1), np.array_split(candidates, LISTS, axis=1), strict=True)]


def _ranked(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """The positions of the k best entries of each query: high scores, then small ids."""
    order = np.lexsort((vec_id, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < k]


def _search(k: int):
    """The work of a block of candidates for a block of queries. Queries that come with a
    cutoff get every entry that may belong to the result, others the first phase's best."""
    def work(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, others = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        if not len(ids) or not len(others):
            return ENTRIES.empty_table()
        parts = _partial_scores(_matrix(left.column("vector"), len(ids)), _matrix(right.column("vector"), len(others)))
        total, own = np.sum(parts, axis=0), ids[:, None] == others[None, :]
        if "cutoff" in left.column_names:
            cutoff = left.column("cutoff").to_numpy()[:, None]
            chosen = np.logical_or.reduce([LISTS * part.astype(np.float64) >= cutoff - 1e-6 * np.abs(cutoff) for part in parts])
            chosen &= total >= cutoff
        else:
            chosen, most = np.zeros(total.shape, bool), min(k + 1, len(others))
            for part in parts:
                np.put_along_axis(chosen, np.argpartition(part, -most, axis=1)[:, -most:], True, axis=1)
        query, other = np.nonzero(chosen & ~own)
        best = _ranked(query, total[query, other], others[other], k)
        query, other = query[best], other[best]
        return pa.table([ids[query], others[other], total[query, other]], schema=ENTRIES)
    return work


def top_inner_products(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """For the rows of ``vectors`` (vec_id, vector of whole numbers) where ``queries`` holds,
    the k rows with the highest inner products: query_id, rank, vec_id, score.

    Ties go to the smaller vec_id. A query doesn't find rows of its own vec_id. Rows without
    an id or a vector, and pairs of different lengths, take no part; rows that repeat count
    once. Scores must fit 64 bits.
    """
    rows = staged(vectors.where("vec_id IS NOT NULL AND size(vector) > 0")
                  .select(F.col("vec_id").cast("long"), "vector").distinct().withColumn("size", F.size("vector")), "vectors")
    asked = rows.where(queries)
    n_blocks, n_asked = (max(1, -(-df.count() // most)) for df, most in ((rows, CANDIDATES), (asked, QUERIES)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = ["size", "block", "query_block"]
    candidates = (rows.select("size", "vec_id", "vector", block(n_blocks).alias("block"), every(n_asked).alias("query_block"))
                  .groupBy(*cell))
    asked = asked.withColumn("query_block", block(n_asked))

    def meet(queries: DataFrame) -> DataFrame:
        queries = queries.select(*(F.col(c).alias(c) for c in queries.columns))  # apart from the candidates' columns
        return (queries.withColumn("block", every(n_blocks)).groupBy(*cell).cogroup(candidates)
                .applyInArrow(_search(k), "query_id BIGINT, vec_id BIGINT, score BIGINT"))

    ranks = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    top = lambda entries: entries.withColumn("rank", ranks).where(F.col("rank") <= k)
    cutoffs = (top(meet(asked)).where(F.col("rank") == k)
               .select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")))
    lowest = F.lit(-(2**63)).cast("long")
    with_cutoff = asked.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", lowest))
    return top(meet(with_cutoff)).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k best matches in a lake root's ``embeddings`` for each row whose vec_id is
    divisible by ``every``."""
    vectors = load(spark, root, "embeddings").select("vec_id", quantized("embedding").alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % every == 0, k)
