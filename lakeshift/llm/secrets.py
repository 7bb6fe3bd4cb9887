"""Secrets in texts, told from copied examples by who else holds them.

Patterns find candidates in each text. A real credential stays with its owner; a sample key
from a tutorial turns up in the repositories of many. Candidate values are hashed and
counted over the whole corpus by distinct owner and repository.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lakeshift.llm.staging import staged
from lakeshift.sources.lake import load

#: Kinds that are always reported, in the order of their reports, with the group that holds
#: the value and its least length. ``token`` is reported only where it looks live.
BASE_KINDS = ("assign", "access", "hex")
_WORDS = ("password", "passwd", "secret", "token", "api_?key")
_ANY_CASE = "|".join(re.sub("[a-z]", lambda m: f"[{m[0].upper()}{m[0]}]", w) for w in _WORDS)
PATTERNS = {
    "assign": (re.compile(rf"""({_ANY_CASE})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
    "token": (re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{24,}={0,2}(?![A-Za-z0-9+/_=-])"), 0, 24),
}

#: A value held by more owners than this is an example that people copy.
MAX_OWNERS = 2

CANDIDATES = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value", pa.string())]))
FOUND = ArrayType(StructType().add("start", "integer").add("rank", "integer").add("end", "integer").add("kind", "string").add("value", "string"))


def looks_random(value: str) -> bool:
    """Digits, upper and lower case, and at least 3.5 bits a character."""
    if not (re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)):
        return False
    return -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values()) >= 3.5


def find_candidates(text: str | None) -> list[dict]:
    """Candidates of a whole text by start, then kind (its rank): start and end in characters,
    and a hash of the value. Base kinds may overlap; a ``token`` lies clear of them."""
    found: list[tuple[int, int, int, str]] = []
    for rank, (pattern, group, least) in enumerate(PATTERNS.values()):
        for match in pattern.finditer(text or ""):
            value = match[group]
            if len(match[group]) < least:
                continue
            if rank == len(BASE_KINDS) and (not looks_random(value) or any(s < match.end() and match.start() < e for s, _, e, _ in found)):
                continue
            found.append((match.start(), rank, match.end(), sha256(value.encode("utf-8", "surrogatepass")).hexdigest()[:32]))
    kinds = list(PATTERNS)
    return [{"start": start, "rank": rank, "end": end, "kind": kinds[rank], "value": value} for start, rank, end, value in sorted(found)]


def find_secrets(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with the candidates of each ``text`` as a column ``secrets``, in place of one
    of that name; without ``keep_text``, less the text."""
    docs = docs.drop("secrets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([find_candidates(t) for t in batch.column("text").to_pylist()], CANDIDATES)
            table = pa.Table.from_batches([batch]).append_column("secrets", found)
            yield from (table if keep_text else table.drop_columns(["text"])).to_batches()

    out = StructType([f for f in docs.schema if keep_text or f.name != "text"]).add("secrets", FOUND)
    return docs.mapInArrow(run, out)


def judge_ownership(found: DataFrame, owner: Column, repository: Column, max_owners: int = MAX_OWNERS) -> DataFrame:
    """Complete the ``secrets`` of ``found`` (from find_secrets) with the numbers of distinct
    owners and repositories that hold the value, and whether it looks ``live``: held by at
    most ``max_owners``.

    Base kinds stay whatever the verdict; others stay only if live. Rows without an owner or
    a repository count as one owner and one repository together.
    """
    rows = staged(found.withColumn("_row", F.monotonically_increasing_id()), "secret-candidates")
    some = F.size("secrets") > 0
    held = rows.where(some).select("_row", F.coalesce(owner, F.lit("")).alias("owner"),
                                   F.coalesce(repository, F.lit("")).alias("repository"), F.explode("secrets").alias("s"))
    holders = (held.groupBy(F.col("s.value").alias("value"))
               .agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")))
    live = F.col("owners") <= max_owners
    judged = (held.select("_row", "s.*").join(holders, "value").where(F.col("kind").isin(*BASE_KINDS) | live)
              .groupBy("_row").agg(F.sort_array(F.collect_list(F.struct(
                  "start", "rank", "end", "kind", "owners", "repositories", live.alias("live")))).alias("secrets")))
    none = F.lit(None).cast(judged.schema["secrets"].dataType)
    return (rows.where(some).drop("secrets").join(judged, "_row", "left")
            .unionByName(rows.where(~some).withColumn("secrets", none)).drop("_row")
            .withColumn("secrets", F.coalesce("secrets", F.array().cast(judged.schema["secrets"].dataType))))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of ``secrets`` in ``text`` replaced by its kind in brackets;
    overlapping spans are replaced together."""
    start = F.aggregate(
        "secrets", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, s: F.struct(
            F.when(s.start >= done.at, F.concat(done.text, F.substring("text", done.at + 1, s.start - done.at), F.lit("["), s.kind, F.lit("]")))
            .otherwise(done.text).alias("text"),
            F.greatest(done.at, s.end).alias("at")))
    return (docs.withColumn("_done", start)
            .withColumn("text", F.when(F.size("secrets") > 0, F.concat("_done.text", F.expr("substring(text, _done.at + 1)")))
                        .otherwise(F.col("text"))).drop("_done"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document of a lake root: doc_id, how many of each base kind, a
    checksum of their spans, all spans, and how many look live.

    A source stands for an owner, its texts of one language for a repository. A span reads
    kind:start:end.
    """
    docs = load(spark, root, "documents").select("doc_id", "source", "lang", "text")
    judged = judge_ownership(find_secrets(docs, keep_text=False), F.col("source"), F.concat_ws("/", "source", "lang"))
    base = F.filter("secrets", lambda s: s.kind.isin(*BASE_KINDS))
    spans = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda keep: F.size(F.filter("secrets", keep)).cast("long")
    of = lambda kind: lambda s: s.kind == kind
    return judged.select(
        "doc_id", *(count(of(kind)).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(spans(base), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"), count(lambda s: s.live).alias("n_live"))
