"""Vector codes against plain fitting with all distances."""

import hashlib
import os

import numpy as np
import pytest

from ordermart.llm.vector_codes import compress, embedding_codes
from tests.llm.conftest import DATA_DIR, by_id

SCHEMA = "vec_id long, embedding array<float>, codes string, label int"


def plain_codes(vectors, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks of vectors in the order of their ids, from all distances in whole numbers."""
    whole = np.floor(np.asarray(vectors, float) * 256).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distances = np.stack([((whole[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(parts)], axis=1)
        codes = distances.argmin(axis=2)
        if step < rounds:
            for p in range(parts):
                for entry in set(codes[:, p].tolist()):
                    books[p, entry] = whole[codes[:, p] == entry, p].sum(axis=0) // (codes[:, p] == entry).sum()
    return codes, distances.min(axis=2).sum(axis=1), books


def check(rows, vectors, coded, **how):
    codes, errors, books = plain_codes(vectors, **how)
    assert (coded.codebooks == books).all()
    found = sorted(rows, key=lambda r: r.vec_id)
    assert [bytes(r.codes) for r in found] == [bytes(c) for c in codes.astype(np.uint8)]
    assert [r.error for r in found] == errors.tolist()


@pytest.mark.parametrize("rounds", [0, 1, 2, 6])
def test_equals_plain_fitting(spark, rounds):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.1, (900, 32)).astype(np.float32)
    vectors[200:500] = vectors[7]  # a large group of copies
    vectors[20] = vectors[10]  # equal entries at the start
    vectors[600:700] = rng.integers(-2, 3, (100, 32)) / 256  # many equal distances
    rows = spark.createDataFrame([(i, v.tolist(), "", 0) for i, v in enumerate(vectors)], SCHEMA).repartition(5)
    coded = compress(rows, parts=8, rounds=rounds)
    check(coded.rows.collect(), vectors, coded, parts=8, rounds=rounds)


def test_odd_rows(spark):
    nan, good = float("nan"), [[k / 7, -k / 3, 0.5, k * k / 9] for k in range(5)]
    odd = [(100, None), (101, []), (102, [nan, 0, 0, 0]), (103, [None, 0, 0, 0]), (104, [1, 2]), (105, [float("-inf"), 0, 0, 0]), (106, [1, 2, 3])]
    rows = spark.createDataFrame([(k, [float(x) for x in v], "", None) for k, v in enumerate(good)]
                                 + [(i, v and [None if x is None else float(x) for x in v], "", 1) for i, v in odd], SCHEMA)
    coded = compress(rows, parts=2)
    check(coded.rows.collect(), np.array(good, np.float32), coded, parts=2)
    repeated = compress(rows.union(rows), parts=2, entries=3).rows.collect()
    assert len(repeated) == 10 and len({(r.vec_id, bytes(r.codes)) for r in repeated}) == 5
    assert compress(rows.limit(0)).rows.collect() == []
    with pytest.raises(Exception, match="too large"):
        compress(spark.createDataFrame([(1, [1e30] * 16, "", 0)], SCHEMA)).rows.collect()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_codes_of_stored_embeddings(spark, name):
    folder = os.path.join(DATA_DIR, name)
    stored = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    stored = [r for r in stored if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    codes, errors, books = plain_codes([r.embedding for r in stored])
    digest = hashlib.sha256(",".join(str(x) for part in books.tolist() for entry in part for x in entry).encode()).hexdigest()
    by_label = {}
    for r, error in zip(stored, errors.tolist()):
        by_label[r.label] = by_label.get(r.label, 0) + error
    found = by_id(embedding_codes(spark, folder))
    assert {i: tuple(r) for i, r in found.items()} == {
        r.vec_id: (r.vec_id, "".join(f"{c:02x}" for c in code), error, by_label[r.label], digest)
        for r, code, error in zip(stored, codes.tolist(), errors.tolist())}
