"""Near-duplicate groups against a comparison of all pairs."""

import itertools
import os
import random

import numpy as np

from ordermart.llm import near_duplicates
from ordermart.llm.components import connected_components
from ordermart.llm.near_duplicates import BANDS, drop_near_duplicates, min_max_signature, near_duplicate_groups
from ordermart.llm.words import WordHashes, shingle_set
from tests.llm.conftest import DATA_DIR, by_id


def shingles(text):
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute(rows, percent=85):
    """The smallest id that each document reaches over pairs of at least ``percent`` percent similarity."""
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)):
            common = len(x & y)
            if 100 * common >= percent * (len(x) + len(y) - common):
                a, b = sorted((top(a), top(b)))
                group[b] = a
    return {i: (len(sets[i]), top(i)) for i in sets}


def told(df):
    return {i: (r.n_shingles, r.component_id) for i, r in by_id(df).items()}


def test_stored_documents_match_all_pairs(spark):
    docs = spark.read.parquet(os.path.join(DATA_DIR, "sf0.01", "documents.parquet"))
    assert told(near_duplicate_groups(docs)) == brute([(r.doc_id, r.text) for r in docs.collect()])


def test_similarity_is_a_parameter(spark):
    docs = spark.read.parquet(os.path.join(DATA_DIR, "sf0.01", "documents.parquet"))
    wanted = brute([(r.doc_id, r.text) for r in docs.collect()], 80)
    assert told(near_duplicate_groups(docs, percent=80)) == wanted


def test_chains_and_large_groups_match_all_pairs(documents):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for _ in range(6):
        text = [rng.choice(words) for _ in range(120)]
        for _ in range(25):
            rows.append(" ".join(text))
            text = list(text)  # each copy changes the one before it, so ends of the chain are no longer alike
            text[rng.randrange(120)] = rng.choice(words)
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    assert told(near_duplicate_groups(documents(rows))) == brute(rows)


def test_large_bands_without_one_head_match_all_pairs(documents, monkeypatch):
    # Copies of a text that none of them equals, beside copies of another that shares half of it: no head is similar to all.
    monkeypatch.setattr(near_duplicates, "GROUP", 16)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    first = [rng.choice(words) for _ in range(200)]
    second = first[:150] + [rng.choice(words) for _ in range(50)]
    rows = []
    for base in [first] * 150 + [second] * 90:
        text = list(base)
        for _ in range(rng.randrange(1, 5)):
            text[rng.randrange(200)] = rng.choice(words)
        rows.append(" ".join(text))
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    assert told(near_duplicate_groups(documents(rows))) == brute(rows)


def test_odd_rows(documents):
    long = " ".join(f"x{i}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one\ttwo"), (6, "one two three"), (7, long), (8, long), (None, "one two")]
    found = {r.doc_id: r for r in near_duplicate_groups(documents(rows)).collect()}
    assert {i: r.component_id for i, r in found.items()} == {
        1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7, None: None}
    assert [found[i].n_shingles for i in (1, 2, 3, 4, 6, 7)] == [0, 0, 0, 1, 1, 59_996]
    assert [found[i].kept for i in (4, 5, None)] == [True, False, True]


def test_filter_keeps_columns_and_one_of_each_group(documents):
    docs = documents([(1, "a b c d e f"), (2, "a b c d e f"), (3, "g"), (None, "a b c d e f")])
    kept = drop_near_duplicates(docs.withColumnRenamed("source", "component_id"))
    assert kept.columns == ["doc_id", "text", "lang", "component_id", "n_chars"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None"]


def test_empty_table(documents):
    assert near_duplicate_groups(documents([])).collect() == []


def test_signature_estimates_similarity():
    hashes = WordHashes()
    words = [f"w{i}" for i in range(1100)]
    a, b = shingle_set(" ".join(words[:1000]), hashes), shingle_set(" ".join(words[100:]), hashes)
    same = np.mean(min_max_signature(a) == min_max_signature(b))
    assert min_max_signature(a).shape == (BANDS, 6)
    assert abs(same - len(np.intersect1d(a, b)) / len(np.union1d(a, b))) < 0.12


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(51, 50), (50, 51), (60, 60), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(tuple(r) for r in found) == [(i, 0) for i in range(41)] + [(50, 50), (51, 50)]
