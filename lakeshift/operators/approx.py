"""Sketch-based estimates over transactions.

Each estimate is a single aggregation whose partial state (a sketch) is built per
partition and merged after the shuffle, so a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog register count 2^14: about 0.8% relative standard error; small sets are
# kept as exact coupon lists by the sketch, so counts up to a few hundred come out exact.
HLL_LG_K = 14

# Rank accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group: str, column: str, alias: str) -> DataFrame:
    """Estimated distinct non-NULL ``column`` values per ``group`` (NULL its own group).

    The sketch leaves out empty strings, so every value is counted behind a sign."""
    return (df.groupBy(group)
            .agg(F.hll_sketch_agg(F.concat(F.lit("="), F.col(column).cast("string")), HLL_LG_K).alias("_sketch"))
            .select(group, F.hll_sketch_estimate("_sketch").cast("double").alias(alias)))


def approx_quantiles_by(df: DataFrame, group: str, column: str,
                        probabilities: dict[str, float]) -> DataFrame:
    """Per group, values of ``column`` at the given ranks; groups without values are absent."""
    names = list(probabilities)
    q = F.percentile_approx(column, [probabilities[n] for n in names], QUANTILE_ACCURACY)
    return (df.where(F.col(column).isNotNull()).groupBy(group).agg(q.alias("_q"))
            .select(group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values of ``column`` on at least ``share`` of the non-NULL rows, with their counts.

    Counts come from a hash aggregate with a map-side partial step (a hot value is one
    partial row per task before the shuffle); the total is one scalar aggregate.
    """
    present = df.where(F.col(column).isNotNull())
    total = present.count()
    counts = present.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") >= F.lit(share * total))
            .select(column, F.col("_n").cast("double").alias("est_rows")))
