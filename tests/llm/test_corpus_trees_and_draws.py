"""The document manifest, MinHash near duplicates and importance resampling against brute-force
versions, over small invented rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshift.llm import merkle, minhash, resampling, similarity

SCHEMA = "doc_id BIGINT, text STRING, source STRING, lang STRING, n_chars BIGINT, hash STRING, score STRING, tree STRING"


def invented(n: int, seed: int = 5) -> list[tuple]:
    """Made-up texts, most of them near copies of others; null, empty and very long ones too."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß0", k=rng.randint(1, 6))) for _ in range(300)]
    texts = [None, "", " \n", "One", "ONE two", "word " * 30_000, "x" * 200_000]
    while len(texts) < n:
        if rng.random() < 0.6 and texts[-1]:
            parts = texts[-1].split(" ")[:200]
            parts[rng.randrange(len(parts))] = rng.choice(vocabulary)
            texts.append(" ".join(parts))
        else:
            texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(3, 150))).capitalize())
    sources = [None, "", "a", "b", "é", "\U0001f642"]
    return [(i, t, "hot" if i % 3 == 0 else sources[i % 6], "en" if i % 7 else None, i, "x", "x", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return invented(400)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    doc_id, _, source, lang, n_chars = row[:5]
    return hashed("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([hashed("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def expected_manifest(rows: list[tuple]) -> Counter:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[2]].append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        by_source[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1])))
        trees[source] = tree([leaf(r, r[1]) for r in by_source[source]])
    above, found = tree([trees[s][-1][0] for s in sources]), Counter()
    for i, source in enumerate(sources):
        for j, row in enumerate(by_source[source]):
            changed = row[0] is not None and row[1] is not None and crc32(str(row[0]).encode()) % 5 == 0
            node, beside = leaf(row, re.sub("[A-Z]", lambda m: m[0].lower(), row[1]) if changed else row[1]), ""
            for levels, at in ((trees[source], j), (above, i)):
                for level in levels[:-1]:
                    run, place = level[at // 16 * 16:at // 16 * 16 + 16], at % 16
                    beside += "".join(run[:place] + run[place + 1:])
                    node = hashed("".join([*run[:place], node, *run[place + 1:]]))
                    at //= 16
            found[(row[0], trees[source][0][j], trees[source][-1][0], above[-1][0], hashed(beside), node, node == above[-1][0])] += 1
    return found


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_whole_trees(docs, rows, levels):
    # with one level a superblock holds 16 nodes, and a source of 134 documents needs two exchanges
    got = merkle.audited(docs, levels)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = Counter(map(tuple, got.collect()))
    assert found == expected_manifest(rows)
    assert {r[-1] for r in found} == {True, False}


def test_manifest_of_odd_rows(spark, empty):
    assert merkle.audited(empty).count() == 0
    odd = [(None, "A", None, None, None), (None, None, None, None, None), (3, "B b", None, "en", 1)] + [(3, "B b", None, "en", 1)] * 20
    fields = "doc_id BIGINT, text STRING, source STRING, lang STRING, n_chars BIGINT"
    assert Counter(map(tuple, merkle.audited(spark.createDataFrame(odd, fields)).collect())) == expected_manifest(odd)
    row = merkle.audited(spark.createDataFrame([(5, "one", "s", "en", 3)], fields)).first()
    assert row.leaf == row.subroot == row.root and row.proof_sha256 == hashed("")


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def components(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return group


@pytest.mark.parametrize("most", [3, 128])
def test_minhash_components_equal_all_pairs(docs, rows, monkeypatch, most):
    monkeypatch.setattr(similarity, "BLOCK_SETS", most)
    monkeypatch.setattr(similarity, "BLOCK_SKETCHES", most)
    sets = {row[0]: shingles(row[1], 4) for row in rows}
    group = components(sets, 80)
    got = minhash.minhash_components(docs, 4, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert sum(r.kept for r in got) < len(got) - 50


def test_a_chain_of_near_copies_is_one_component(spark, monkeypatch):
    # each text differs from the next in one word, so the ends have little in common
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join([f"v{i}" for i in range(n)] + words[n:]) for n in range(0, 40)]
    monkeypatch.setattr(similarity, "BLOCK_SETS", 4)
    monkeypatch.setattr(similarity, "BLOCK_SKETCHES", 4)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING")
    assert {r.component_id for r in minhash.minhash_components(docs, 4, 80).collect()} == {0}


def test_minhash_components_of_odd_rows(spark, empty):
    assert minhash.minhash_components(empty, 4, 80).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (None, None), (None, "c")], "doc_id BIGINT, text STRING")
    got = Counter((r.component_id, r.kept) for r in minhash.minhash_components(rows, 4, 80).collect())
    assert got == {(5, True): 2, (5, False): 1, (None, True): 2}


def test_sets_meet_as_often_as_their_similarity_says():
    rng = np.random.default_rng(1)
    for similar, least, most in ((0.8, 1.0, 1.0), (0.1, 0.0, 0.03)):
        numbers = rng.integers(0, 1 << 63, (2000, 200), dtype=np.uint64) * np.uint64(2)
        common = int(200 * similar)
        left, right = ([np.concatenate((n[:common], n[common + side::2])) for n in numbers] for side in (0, 1))
        met = (minhash.table_keys(left) == minhash.table_keys(right)).any(axis=1).mean()
        assert least <= met <= most


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected_draw(rows: list[tuple], target: list[str | None], percent: int) -> dict[int, tuple]:
    found = {row[0]: features(row[1]) for row in rows}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for text in target for b in features(text)[1])
    s_all, t_all = s.total() + 10_000, t.total() + 10_000
    gains = [floor(1000 * log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in range(10_000)]
    scores = {}
    for i, (_, f) in found.items():
        drawn = int(hashed(f"42:{i}")[:8], 16)
        weight = sum(gains[b] for b in f)
        scores[i] = len(f), weight, weight + floor(-1000 * log(-log((drawn + 0.5) / 4294967296)))
    order = sorted((i for i in found if found[i][0] >= 20), key=lambda i: (-scores[i][2], i))
    ranks = {i: rank for rank, i in enumerate(order[:percent * len(order) // 100], 1)}
    return {i: (*scores[i], ranks.get(i)) for i in found}


@pytest.mark.parametrize("percent, segments", [(5, 8), (60, 8), (100, 3), (0, 8)])
def test_resampling_equals_one_sorted_list(spark, docs, rows, percent, segments):
    target = [rows[40][1], None, "", rows[90][1]]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", segments)
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text STRING"), percent).collect()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected_draw(rows, target, percent)


def test_ties_repeated_rows_and_missing_ids_are_ranked_once_each(spark, empty):
    text = " ".join(["word"] * 25)
    docs = spark.createDataFrame([(7, text)] * 60 + [(None, text)] * 30 + [(1, None), (2, "few words")], "doc_id BIGINT, text STRING").repartition(6)
    got = resampling.resample(docs, docs, percent=50).collect()
    assert sorted(r.rank for r in got if r.rank) == list(range(1, 46)) and len(got) == 92
    assert resampling.resample(empty, empty).count() == 0
    tied = spark.range(500).select(F.col("id").alias("doc_id"), F.lit(3).cast("long").alias("score")).repartition(7)
    assert {(r.doc_id, r.rank) for r in resampling.ranked(tied, F.lit(True), 10).collect() if r.rank} == {(i, i + 1) for i in range(50)}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text(alphabet="aB0é \n-_~\x00\x7fß語", max_size=40), max_size=6), st.integers(0, 3))
def test_buckets_are_checksums_of_joined_words(texts, skipped):
    array = pa.array(texts, pa.string()).slice(min(skipped, len(texts)))
    n_words, found = resampling.ngram_buckets(array)
    buckets = defaultdict(list)
    for owner, bucket in found:
        for i, b in zip(owner.tolist(), bucket.tolist(), strict=True):
            buckets[i].append(b)
    assert [(n, buckets[i]) for i, n in enumerate(n_words.tolist())] == [features(t) for t in array.to_pylist()]
