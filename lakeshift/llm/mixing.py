"""Mixing sources to target weights with Pareto order sampling.

Each source gets a share of all words by its weight, up to a number of repeats. A document's
expected copies are its source's target over its size. The whole part is certain; for the
rest, documents are ranked by random odds divided by their inclusion odds, and the first
ones are taken until the source has its words. Within a source, inclusion odds grow with the
root of a document's size: long documents, which are few, are not left to chance as much, and
the last place goes to a short one, so that the words come close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.staging import staged
from lakeshift.sources.lake import load

#: Steps of the ranking, from first to last. The cut is looked for in one step only.
STEPS = 4_096


def word_count(text: str = "text") -> Column:
    """Runs of characters other than space and tab to carriage return; 0 for null."""
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.filter(F.split(plain, " "), lambda word: word != "")).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], most: float) -> DataFrame:
    """(source, source_size, typical_size, target) for ``sizes`` (source, size). The typical
    size is the mean of documents that have words.

    Sources by code point, null last, take ``weights`` in turn and share all words. None gets
    more than ``most`` times its size: sources reach that limit in the order of limit over
    weight, and the others share what is left by weight.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.avg(F.when(F.col("size") > 0, F.col("size"))).alias("typical_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    rows = totals.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    rows = rows.withColumn("level", level).withColumn("limited", F.col("limit") <= F.col("level") * F.col("weight"))
    shared = F.first(F.when(~F.col("limited"), F.col("level")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("target", F.when(F.col("limited"), F.col("limit")).otherwise(F.col("weight") * shared)).select(
        "source", "source_size", "typical_size", "target")


def mix_sources(docs: DataFrame, weights: list[float], most: int = 3, seed: int = 7, carried: tuple[str, ...] = ()) -> DataFrame:
    """How many copies of each row of ``docs`` (doc_id, source, size) a mix takes: those
    columns, the ``carried`` ones, source_size, target and copies, 0 to ``most``.

    The draw follows from doc_id, size and ``seed`` alone: reruns agree, and equal rows are
    treated alike. Null sources are a source of their own; documents of size 0 are never
    taken. A source's words miss its target by no more than about half a document.
    """
    docs = staged(docs.select("doc_id", "source", "size", *carried), "mixing")
    targets = source_targets(docs, weights, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(ratio + 1e-9).cast("int")
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    part, chance = F.col("part"), F.col("draw")
    odds = part / (1 - part) * F.sqrt(F.col("size") / F.col("typical_size"))
    ranked = (docs.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
              .select("d.*", "source_size", "typical_size", "target", whole.alias("whole"),
                      F.greatest(F.lit(0.0), ratio - whole).alias("part"), draw.alias("draw"))
              .withColumn("rank", F.when((part > 0) & (F.col("size") > 0), chance / (1 - chance) / odds))
              .withColumn("step", F.floor(F.col("rank") / (1 + F.col("rank")) * STEPS)))
    steps = ranked.where("size > 0 AND part > 0").groupBy("source", "step").agg(
        F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("part").alias("part"))
    earlier = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (steps.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
            .withColumn("room", F.col("part") * F.col("source_size") - F.col("before"))
            .where("room > 0 AND room <= words").select("source", F.col("step").alias("cut"), "room"))
    placed = (ranked.alias("r").join(cuts.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")), "left")
              .select("r.*", "cut", "room"))
    inside = Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    at_cut = F.col("step") == F.col("cut")
    on_cut = (placed.where(at_cut & (F.col("size") > 0))
              .withColumn("more", (F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2 <= F.col("room")).cast("int")))
    others = (placed.where(~F.coalesce(at_cut & (F.col("size") > 0), F.lit(False)))
              .withColumn("more", F.coalesce((F.col("step") < F.col("cut")) & (part > 0), F.lit(False)).cast("int")))
    return others.unionByName(on_cut).select(
        "doc_id", "source", "size", *carried, "source_size", "target",
        F.when(F.col("size") > 0, F.col("whole") + F.col("more")).otherwise(0).alias("copies"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix takes of every document of a lake root, sources weighing 5, 2 and
    1 in turn: doc_id, size, source_size, target, taken."""
    docs = load(spark, root, "documents").select("doc_id", "source", word_count().alias("size"))
    return (mix_sources(docs, [5, 2, 1])
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
