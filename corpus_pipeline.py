"""From raw documents to packed training sequences.

Each stage takes all that its predecessor kept and decides on it with one operator. Every
stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm import mixing, packing, secrets, similarity, toxicity
from lakeshift.llm.staging import staged
from lakeshift.llm.tokens import vocabulary_file
from lakeshift.sources.lake import load


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that a classifier, learnt from the root's labels, finds harmless."""
    model = toxicity.fit(toxicity.training_texts(docs, load(spark, root, "labels")))
    return toxicity.score_documents(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its 5-word shingles, directly or
    through others. Rows are told apart by id and text: different texts with the same id, or
    without one, are different documents, and a row that repeats stays once."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = similarity.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"), shingle=5, percent=80)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row", "doc_id"]).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by their kind. Values that many sources hold are examples
    and stay, whatever their kind."""
    found = secrets.judge_ownership(secrets.find_secrets(docs), F.col("source"), F.concat_ws("/", "source", "lang"))
    found = found.withColumn("secrets", F.filter("secrets", lambda secret: secret.live))
    return secrets.redact(found).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take as many copies of each row as its source's weight asks for. The draw sees a row's
    size, source and two checksums, which stand for the whole row; equal rows are drawn one by
    one and their copies added up."""
    key = {"_row": F.xxhash64(*docs.columns), "_more": F.xxhash64(F.lit("more"), *docs.columns)}
    rows = docs.withColumns(key)
    sizes = rows.select(F.col("_row").alias("doc_id"), "_more", "source", mixing.word_count().alias("size"))
    copies = (mixing.mix_sources(sizes, [5, 2, 1], carried=("_more",)).where("copies > 0")
              .groupBy(F.col("doc_id").alias("_row"), "_more").agg(F.sum("copies").cast("int").alias("_copies")))
    return (rows.dropDuplicates([*key]).join(copies, [*key])
            .select(*docs.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).drop("_copy"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts and place them in sequences of 4096 tokens."""
    return packing.pack_corpus(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a lake root; each is written before the next reads it."""
    docs = load(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
