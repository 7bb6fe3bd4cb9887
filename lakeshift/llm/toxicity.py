"""Toxicity scores from a linear classifier on character n-grams.

Each text is the set of its n-grams of 3 to 5 characters in lower case. A feature's value is
its naive Bayes log-count ratio between toxic and clean texts, drawn towards zero by three
standard errors, so that only n-grams which set the classes apart beyond chance take part
and a long harmless text doesn't gather a score. Logistic regression weighs what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift.llm.staging import staged
from lakeshift.sources.lake import load

#: Hashed n-grams.
BUCKETS = 1 << 20

#: Letters hashed at once.
BLOCK = 1 << 16

#: Labelled texts that a model is fitted on, at most; chosen by a hash of their doc_id.
MAX_TRAINING_TEXTS = 8_000

#: Training texts whose gradient is computed at once.
FITTED_AT_ONCE = 500

LENGTHS = (3, 4, 5)
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


@dataclass(frozen=True)
class Model:
    """The weight of each n-gram bucket, times its log-count ratio, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """How likely a text is toxic, from 0 to 1."""
        used = np.unique(np.concatenate([found[self.weights[found] != 0] for found in ngram_buckets(text)]))
        total = self.intercept + float(self.weights[used].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -40, 40))))


def ngram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of a text, repeats included: one array for each length and
    BLOCK letters, so that the working memory stays the same for texts of any size."""
    text = (text or "").lower()
    for at in range(0, max(1, len(text)), BLOCK):
        letters = np.frombuffer(text[at:at + BLOCK + max(LENGTHS) - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        runs = np.zeros(len(letters), np.uint32)
        for i in range(max(LENGTHS)):
            runs = runs[:max(0, len(letters) - i)] + letters[i:] * _FACTORS[i]
            if i + 1 in LENGTHS:
                spread = (runs ^ (runs >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
                yield ((spread ^ (spread >> np.uint32(12))) & np.uint32(BUCKETS - 1)).astype(np.int64)[:BLOCK]


def _text_features(text: str | None) -> np.ndarray:
    return np.unique(np.concatenate([np.unique(found) for found in ngram_buckets(text)]))


def log_count_ratios(texts: DataFrame) -> np.ndarray:
    """The ratio of each bucket over ``texts`` (text, toxic), drawn towards zero."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                counts[toxic, _text_features(text)] += 1
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], names=["bucket", "clean", "toxic"])

    sizes = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    found = (texts.mapInArrow(count, "bucket BIGINT, clean BIGINT, toxic BIGINT").groupBy("bucket")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    clean, toxic = F.col("clean") + 1, F.col("toxic") + 1
    ratio = F.log(toxic / (sizes.get(1, 0) + 2)) - F.log(clean / (sizes.get(0, 0) + 2))
    certain = F.abs(ratio) - 3 * F.sqrt(1 / toxic + 1 / clean)
    kept = found.select("bucket", (F.signum(ratio) * certain).alias("ratio")).where(certain > 0).toPandas()
    ratios = np.zeros(BUCKETS, np.float32)
    ratios[kept.bucket.to_numpy(np.int64)] = kept.ratio
    return ratios


def fit(texts: DataFrame, steps: int = 150, penalty: float = 1e-4) -> Model:
    """Fit a model on ``texts`` (text, toxic 0 or 1), at most MAX_TRAINING_TEXTS rows. The
    driver gets the buckets that matter, one short list for each text. Without texts of both
    classes the model gives every text the same score, below one half."""
    ratios = log_count_ratios(texts)

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [found[ratios[found] != 0].astype(np.int32) for found in map(_text_features, batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32())), batch.column("toxic")], names=["buckets", "toxic"])

    rows = texts.mapInArrow(used, "buckets ARRAY<INT>, toxic INT").toArrow()
    labels = rows.column("toxic").to_numpy().astype(np.float64)
    if not 0 < labels.sum() < len(labels):
        return Model(np.zeros(BUCKETS), -1.0)
    names = np.flatnonzero(ratios)
    place, values = np.zeros(BUCKETS, np.int32), ratios[names]
    place[names] = np.arange(len(names))
    blocks = []  # of texts: their labels, the text of each entry, and its place in names
    for batch in rows.to_batches(max_chunksize=FITTED_AT_ONCE):
        lists = batch.column("buckets")
        blocks.append((batch.column("toxic").to_numpy(), np.repeat(np.arange(len(lists), dtype=np.int16), np.diff(lists.offsets)), place[lists.flatten()]))
    del rows
    weights, moments = np.zeros(len(names) + 1), np.zeros((2, len(names) + 1))
    for step in range(1, steps + 1):  # Adam on the whole sample
        slope = np.zeros(len(names) + 1)
        effect = values * weights[:-1]
        for truth, doc, column in blocks:
            scores = np.bincount(doc, effect[column], len(truth)) + weights[-1]
            error = 1 / (1 + np.exp(-np.clip(scores, -40, 40))) - truth
            slope[:-1] += values * np.bincount(column, error[doc], len(names))
            slope[-1] += error.sum()
        slope /= len(labels)
        slope[:-1] += penalty * weights[:-1]
        moments = np.array([[0.9], [0.99]]) * moments + np.array([[0.1], [0.01]]) * np.stack([slope, slope**2])
        weights -= 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
    full = np.zeros(BUCKETS)
    full[names] = weights[:-1] * ratios[names]
    return Model(full.astype(np.float32), float(weights[-1]))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of labelled documents that are not held out, MAX_TRAINING_TEXTS at most. A
    document with several labels counts as toxic if one of them says so; of rows that share an
    id, the text that sorts first is taken; rows without a label are left out."""
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_TEXTS))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    return staged(texts.select("text", "toxic"), "toxicity-training")


def score_documents(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with a column ``score``, or another name, in place of one of that name. Only
    ``text`` is looked at; a null text scores as an empty one."""
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(text.as_py()) for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, column])

    return docs.mapInArrow(run, StructType([*docs.schema]).add(column, "double"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A score for every document of a lake root, learnt from its ``labels`` table."""
    docs = load(spark, root, "documents")
    model = fit(training_texts(docs, load(spark, root, "labels")))
    return (score_documents(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
