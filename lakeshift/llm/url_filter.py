"""URL verdicts from host and path rules and, where no rule fits, a trained classifier.

The classifier is a logistic regression on hashed character n-grams of host and path. It
learns from a small labelled table and judges addresses it has never seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters in an n-gram, and buckets that n-grams are hashed to.
LENGTHS, BUCKETS = (3, 4, 5), 1 << 16

#: Labelled addresses a model is fitted on, at most; chosen by a hash of the address.
MAX_LABELLED = 10_000

Rule = tuple[str, str, str]


def host_of(url: str = "url") -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A to Z in lower
    case; empty if the address is null or has no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str = "url") -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest of ``rules`` (verdict, host, start of the path) for an address, as a struct of
    rule and verdict; null if none fits. A rule fits its host and all subdomains."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _ngrams(text: Column) -> Column:
    def of(n: int) -> Column:
        starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.substring(text, at, F.lit(n)))
    return F.concat(*map(of, LENGTHS))


def with_features(urls: DataFrame) -> DataFrame:
    """``urls`` (host, path) with their n-grams; the ends of the host are marked, so that the
    start of a name differs from its middle, and those of the path from those of the host."""
    return urls.withColumn("ngrams", F.concat(
        _ngrams(F.concat(F.lit("^"), "host", F.lit("$"))), F.transform(_ngrams(F.col("path")), lambda g: F.concat(F.lit("/"), g))))


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """A classifier from ``labelled`` (url, blocked 0 or 1); at most MAX_LABELLED rows of it."""
    rows = (labelled.where(F.col("blocked").isin(0, 1)).select(host_of().alias("host"), path_of().alias("path"), F.col("blocked").cast("double").alias("label"))
            .distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(MAX_LABELLED))
    counts = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=BUCKETS, binary=True)
    return Pipeline(stages=[counts, LogisticRegression(regParam=0.01, maxIter=50)]).fit(with_features(rows))


def judge_urls(pages: DataFrame, rules: list[Rule], model: PipelineModel) -> DataFrame:
    """Host, path, rule and verdict of every row of ``pages`` (page_id, url), and the model's
    probability that an address should be blocked. Null and odd addresses have an empty host
    and path and are judged like any other."""
    urls = with_features(pages.select("page_id", host_of().alias("host"), path_of().alias("path")))
    ruled = F.col("found")
    return (model.transform(urls).withColumn("blocked", vector_to_array("probability")[1])
            .withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", ruled["rule"].alias("rule"),
                    F.coalesce(ruled["verdict"], F.when(F.col("blocked") >= 0.5, "block").otherwise("allow")).alias("verdict"), "blocked"))
