"""Quality verdicts from rules that vote, weighed by how much they can be trusted.

Each rule finds a text good, doubtful or clearly bad, or abstains. Bad texts are of several
kinds, one for each rule that finds their main fault. Expectation maximisation estimates from
the votes alone how often each rule votes what on good texts and on each kind of bad ones. A
doubtful vote can therefore be outvoted: a text is kept if it is probably good given all votes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.staging import staged
from lakeshift.sources.lake import load

#: Words in the windows whose repeats are counted.
WINDOW = 8

#: The votes of a rule: clearly bad, doubtful, no opinion, good.
VOTES = (-2, -1, 0, 1)

#: Votes that are assumed for each rule before any are seen: on good texts, then on each kind
#: of bad ones. They are few and of a fixed number, so a corpus of any size outweighs them.
ASSUMED = 20 * np.array([[0.001, 0.1, 0.449, 0.45], [0.25, 0.25, 0.25, 0.25]])

_SYMBOLS = "#*$%&|<>"


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and counts over the whole text, a null one counting as
    empty: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, n_capitals
    and n_sentence_ends.

    Words are runs of characters other than space and tab to carriage return. A line counts
    if it has a word; it is a duplicate if an earlier line equals it. A word repeats if it
    lies in a window of 8 words that the text holds twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    filled = lambda parts: F.filter(parts, lambda part: part != "")
    rows = docs.select("doc_id", text.alias("text"), filled(F.split(plain, " ")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\x0c\r", "    ")) != "")
    count = lambda pieces: F.size(pieces).cast("long")
    rows = rows.select(
        "doc_id", count(F.col("words")).alias("n_words"), F.length(F.translate("text", "\t\n\x0b\x0c\r ", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("long").alias("n_capitals"),
        (F.length("text") - F.length(F.translate("text", ".!?", ""))).cast("long").alias("n_sentence_ends"),
        lines.alias("lines"), F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    pairs = _joined("hashes", 1)
    rows = rows.withColumn("twos", pairs).withColumn("fours", _joined("twos", 2)).withColumn("windows", _joined("fours", 4))
    rows = rows.withColumn("ordered", F.sort_array("windows"))
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    rows = rows.withColumn("placed", F.when(repeated, placed))
    same = lambda a, b: F.coalesce(F.get(F.col("placed"), a)["window"] == F.get(F.col("placed"), b)["window"], F.lit(False))
    found = F.filter("placed", lambda _, i: (same(i, i - 1) & (i > 0)) | same(i, i + 1))
    rows = rows.withColumn("starts", F.sort_array(F.transform(found, lambda p: p["at"])))
    covered = F.aggregate("starts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda done, start: F.struct(
        (done["n"] + start + WINDOW - F.greatest(start, done["end"])).alias("n"), (start + WINDOW).alias("end")))["n"]
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", count(F.col("lines")).alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), "n_capitals", "n_sentence_ends")


def _joined(column: str, step: int) -> Column:
    """A hash of each element and the one ``step`` places on: runs of twice the length."""
    return F.transform(F.slice(column, F.lit(1), F.greatest(F.size(column) - step, F.lit(0))),
                       lambda x, i: F.xxhash64(x, F.get(F.col(column), i + step)))


def votes() -> dict[str, Column]:
    """What each rule says of text_statistics: one of VOTES."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    grade = lambda share, doubtful, bad: F.when(share > bad, -2).when(share > doubtful, -1).otherwise(0)
    ends, lines, length = F.col("n_sentence_ends") / words, F.greatest("n_lines", F.lit(1)), F.col("word_chars") / words
    return {
        "length": F.when(F.col("n_words") < 20, -1).otherwise(0),
        "sentences": (F.when((ends == 0) & (F.col("n_words") >= 50), -2).when(ends > 0.6, -1)
                      .when(ends.between(0.01, 0.35), 1).otherwise(0)),
        "word_length": F.when(~length.between(2, 18), -2).when(~length.between(3, 12), -1).otherwise(0),
        "symbols": grade(F.col("n_symbols") / words, 0.05, 0.1),
        "repeated_words": grade(F.col("n_repeat_words") / words, 0.2, 0.3),
        "repeated_lines": grade(F.col("n_dup_lines") / lines, 0.3, 0.5),
        "capitals": grade(F.col("n_capitals") / chars, 0.2, 0.3),
    }


@dataclass(frozen=True)
class Trust:
    """The share of good texts and of each kind of bad ones, and the chance of every vote there:
    an array of classes, rules and votes. Class 0 is good; class i has the fault of rule i - 1."""

    shares: np.ndarray
    chances: np.ndarray

    def probability(self, found: list[Column]) -> Column:
        """The probability that a text with these votes is good."""
        logs, odds = np.log(self.chances), F.lit(0.0)
        for kind, fault in enumerate(found, 1):
            weight = F.lit(float(np.log(self.shares[kind] / self.shares[0])))
            for vote, more in zip(found, logs[kind] - logs[0], strict=True):
                weight += F.element_at(F.array(*map(F.lit, more.tolist())), vote - VOTES[0] + 1)
            odds += F.when(fault < 0, F.exp(weight)).otherwise(0.0)
        return 1 / (1 + odds)


def estimate_trust(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> Trust:
    """Expectation maximisation over distinct rows of votes and how often each occurs.

    Texts that a rule finds clearly bad count as bad throughout, so that a common fault does
    not pass for normal; what all other votes are worth is learnt from the company they keep.
    """
    is_vote = np.stack([patterns == v for v in VOTES], axis=2).astype(float)
    clear = patterns == VOTES[0]
    possible = np.column_stack([~clear.any(axis=1), patterns < 0])
    belief = np.column_stack([~clear.any(axis=1), clear]).astype(float)
    belief /= belief.sum(axis=1, keepdims=True)
    assumed = np.stack([ASSUMED[0], *[ASSUMED[1]] * patterns.shape[1]])[:, None, :]
    for _ in range(rounds):
        weights = belief * counts[:, None]
        shares = (weights.sum(axis=0) + 1) / (weights.sum() + weights.shape[1])
        chances = np.einsum("pc,prv->crv", weights, is_vote) + assumed
        chances /= chances.sum(axis=2, keepdims=True)
        logs = np.where(possible, np.einsum("prv,crv->pc", is_vote, np.log(chances)) + np.log(shares), -np.inf)
        belief = np.exp(logs - logs.max(axis=1, keepdims=True))
        belief /= belief.sum(axis=1, keepdims=True)
    return Trust(shares, chances)


def judge_quality(statistics: DataFrame) -> DataFrame:
    """``statistics`` with ``quality``, the probability that a text is good. The driver sees one
    count for each combination of votes, of which there are at most 4 ** 7."""
    statistics, rules = staged(statistics, "text-statistics"), votes()
    found = statistics.groupBy(*(vote.alias(name) for name, vote in rules.items())).count().collect()
    if not found:
        return statistics.withColumn("quality", F.lit(0.5))
    table = np.array([list(row) for row in found], np.int64)
    trust = estimate_trust(table[:, :-1], table[:, -1].astype(float))
    return statistics.withColumn("quality", trust.probability(list(rules.values())))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document of a lake root. Texts of fewer than 20 words, or
    with more than 30% of their words repeated, fail outright; the votes decide on the rest."""
    found = judge_quality(text_statistics(load(spark, root, "documents")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
