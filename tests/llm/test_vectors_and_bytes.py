"""Clustering, whitening and byte-level encoding against brute force and the tokenizer's own library.

All vectors and texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from chainledger.llm import byte_bpe, centroids, whitening

VECTORS = "vec_id long, embedding array<double>, cluster string, vector int"  # the last two share names with columns used inside


def vector_table(spark, size=64, count=300, seed=3):
    """Random vectors, some of them equal, and rows that take no part."""
    r = np.random.default_rng(seed)
    data = r.normal(size=(count, size)) * np.linspace(3, 0.5, size)
    data[-20:] = data[0]
    rows = [(k, x.tolist(), "x", 1) for k, x in enumerate(data)]
    odd = [(900, None, "x", 1), (901, [], None, None), (902, [float("nan")] * size, "x", 1), (903, [1.0] * (size - 1) + [None], "x", 1),
           (904, [float("-inf")] * size, "x", 1)]
    return spark.createDataFrame(rows + odd, VECTORS), data


def plain_clusters(ids, data, count, rounds):
    first = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"1:{ids[k]}".encode()).hexdigest())[:count]
    centres = data[first]
    for turn in range(rounds + 1):
        far = np.square(data[:, None] - centres[None]).sum(2)
        number = far.argmin(1)
        if turn < rounds:
            centres = np.array([data[number == c].sum(0) // (number == c).sum() if (number == c).any() else centres[c] for c in range(len(centres))])
    return number, far.min(1), centres


def test_clusters_equal_comparing_all_centroids(spark):
    table, data = vector_table(spark)
    table = table.unionByName(spark.createDataFrame([(950, [1.0, 2.0], "short", 1)], VECTORS))
    number, distance, centres = plain_clusters(range(len(data)), np.floor(64 * data).astype(np.int64), 16, 3)
    rows = {r.vec_id: r for r in centroids.cluster(table).collect()}
    assert sorted(rows) == list(range(len(data)))
    for k, r in rows.items():
        text = ",".join(map(str, centres[number[k]].tolist()))
        assert (r.cluster, r.distance, r.inertia) == (number[k], distance[k], distance.sum())
        assert r.cluster_inertia == distance[number == number[k]].sum()
        assert r.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_bounds_never_rule_out_the_nearest_centroid():
    r = np.random.default_rng(5)
    for scale in (2, 1000, 1 << 26):
        data = r.integers(-scale, scale, size=(2000, 64))
        centres = np.concatenate([data[:12], data[:4]])  # the last four tie with the first
        rotation = centroids.Rotation(data[:300].astype(float))
        number, distance = centroids.nearest(data, *rotation(data), centres, rotation)
        far = np.square(data[:, None] - centres[None]).sum(2)
        assert (number == far.argmin(1)).all() and (distance == far.min(1)).all()


def test_small_and_repeated_tables_cluster(spark):
    table, _ = vector_table(spark)
    assert centroids.cluster(table.limit(0)).count() == 0
    few = table.filter("vec_id < 3")
    assert {(r.cluster, r.distance) for r in centroids.cluster(few.union(few)).collect()} >= {(0, 0)}
    assert centroids.cluster(few.union(few)).count() == 6
    with pytest.raises(Exception, match="too large"):
        centroids.cluster(few.withColumn("embedding", F.transform("embedding", lambda x: x * 1e12))).count()


def test_whitened_vectors_equal_a_plain_eigendecomposition(spark):
    table, data = vector_table(spark, size=12)
    whole = np.floor(1024 * data).astype(np.int64) + 100_000
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    plain = (whole - whole.mean(0)) @ axes[:, :8] / np.sqrt(values[:8])
    rows = whitening.whiten(table).toPandas()
    found = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(found * np.sign((found * plain).sum(0)) - plain).max() < 1e-9
    assert np.allclose(rows.groupby("component").explained.first(), values[:8] / values.sum(), rtol=1e-9)
    assert rows.identity_error.max() < 1e-9 and set(rows.n) == {len(data)}
    deviation = np.square(len(data) * whole - whole.sum(0)).sum(1)
    assert [int(x) for x in rows[rows.component == 1].sort_values("vec_id").deviation] == deviation.tolist()


def test_dependent_and_constant_components_are_left_out(spark):
    r = np.random.default_rng(8)
    base = r.integers(-50, 50, size=(200, 3))
    data = np.column_stack([base, base[:, :1] * 2, np.ones(200)])
    rows = whitening.whiten(spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(data)], "vec_id long, embedding array<double>"))
    assert {x.component for x in rows.select("component").distinct().collect()} == {1, 2, 3}
    assert rows.agg(F.max("identity_error")).first()[0] < 1e-9


def test_tables_without_variance_have_no_components(spark):
    table, _ = vector_table(spark)
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.filter("vec_id = 0 or vec_id between 280 and 299")).count() == 0  # copies of one vector
    with pytest.raises(ValueError, match="components"):
        whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>"))


def test_exact_squares_beyond_64_bits():
    rows = np.array([[1 << 40, -3], [0, 1]])
    assert [int(x) for x in whitening.squares(rows)] == [(1 << 80) + 9, 1]


@pytest.fixture(scope="module")
def library():
    # The split pattern that belongs to the vocabulary.
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = byte_bpe.Vocabulary(byte_bpe.rank_file()).ranks
    return tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def expected(library, text):
    ids = library.encode_ordinary(text)
    return len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()


def odd_texts():
    r = random.Random(1)
    letters = "abcdeéßΣσ \n\t'!.,-_0123中😀́\x1c \xa0ª²sll"
    mixed = ["".join(r.choice(letters) for _ in range(r.randrange(300))) for _ in range(400)]
    return ["", " ", "a" * 9000, "ab" * 4000, " " * 3000 + "x", "it's WE'LL  \n\n go", "<|endoftext|>", "мир 世界 नमस्ते"] + mixed


def test_replayed_merges_equal_encoding_each_text(library, monkeypatch):
    encoder = byte_bpe.Encoder(byte_bpe.rank_file())
    texts = odd_texts()
    assert list(zip(*encoder.digests(texts))) == [expected(library, t) for t in texts]
    monkeypatch.setattr(byte_bpe, "CORPUS", 40)  # texts are cut, and words are forgotten
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 30)
    cut = [p for t in texts for p in byte_bpe.slices(t, 40)]
    assert "".join(cut) == "".join(texts) and len(cut) > 2 * len(texts)
    assert list(zip(*encoder.digests(texts))) == [expected(library, t) for t in texts]


def test_every_character_is_split_as_the_library_does(library):
    encoder = byte_bpe.Encoder(byte_bpe.rank_file())
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(before + c for c in letters[k:k + 5000]) for k in range(0, len(letters), 5000) for before in ("a", "1 ", "! ")]
    assert encoder.digests(texts)[1] == [expected(library, t)[1] for t in texts]


def test_encoded_documents(spark, library):
    rows = [(1, None, 5), (2, "", 5), (3, "the cat", 5), (3, "the cat", 5)]
    out = byte_bpe.encode_documents(spark.createDataFrame(rows, "doc_id int, text string, n_tokens int"), byte_bpe.rank_file()).collect()
    assert sorted(map(tuple, out)) == sorted((k, *expected(library, t or "")) for k, t, _ in rows)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_documents(empty, byte_bpe.rank_file()).count() == 0
