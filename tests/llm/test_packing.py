"""Tokenizing and packing: ids as the tokenizer gives them, and every id in exactly one place."""

import itertools
import os
import random

import numpy as np
from tokenizers import Tokenizer

from ordermart.llm.packing import fullest, pack_documents, plan_sequences, tokenizer_file
from ordermart.llm.tokens import load_encoding, token_ids
from tests.llm.conftest import DATA_DIR


def test_ids_match_the_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = ["", "Hello, world's  end\n\n x", "<|endoftext|>a", "ñandú 漢字 🙂\t\t", "a" * 5000, " " * 300]
    for text in texts:
        ids = load_encoding(tokenizer_file()).encode_to_numpy(text, allowed_special="all").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_long_white_space_has_the_same_ids():
    whole = Tokenizer.from_file(tokenizer_file())
    for text in (" " * 2_000_000 + "x", "a \n\t" + "\n" * 1_000_000):
        assert token_ids(tokenizer_file(), text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_fullest_combination_matches_trying_all():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(7)]
        free = rng.randint(1, 60)
        left = {x: lengths.count(x) for x in lengths}
        used = fullest(free, left)
        assert all(n <= left[x] for x, n in used.items())
        sums = [sum(c) for n in range(8) for c in itertools.combinations(lengths, n) if sum(c) <= free]
        assert sum(x * n for x, n in used.items()) == max(sums)


def least_sequences(counts, capacity):
    """A number of sequences that no packing can go below, by dual feasible functions.

    Such a function gives each length a weight so that pieces that fit into one sequence never weigh more than 1 together.
    """
    length, n = np.array(list(counts)), np.array(list(counts.values()))
    bounds = []
    for edge in range(capacity // 2 + 1):
        rounded = np.where(length > capacity - edge, capacity, np.where(length < edge, 0, length))
        for k in range(1, 5):
            scaled = (k + 1) * rounded
            weight = np.where(scaled % capacity == 0, rounded / capacity, scaled // capacity / k)
            bounds.append((weight * n).sum())
    return max(bounds)


def test_plan_places_every_piece_once():
    rng = random.Random(2)
    counts = {rng.randint(1, 2048): rng.randint(1, 500) for _ in range(300)} | {2048: 7}
    plan = plan_sequences(counts, 2048)
    for length, n in counts.items():
        ranges = sorted((low, high) for x, low, high, *_ in plan if x == length)
        assert ranges[0][0] == 0 and ranges[-1][1] == n
        assert all(a[1] == b[0] for a, b in itertools.pairwise(ranges))
    sequences = max(sequence + (high - low) // times for _, low, high, sequence, times, _ in plan)
    least = least_sequences(counts, 2048)
    assert sequences <= 1.01 * least + 1


def check(docs, pieces):
    """Puts the documents together again from the sequences."""
    encoding = load_encoding(tokenizer_file())
    rows = pieces.collect()
    sequences = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        assert [a for a, _ in sorted(places)] == list(itertools.accumulate([n for _, n in sorted(places)][:-1], initial=0))
        assert sum(n for _, n in places) <= 2048
    read = {}
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.start == sum(map(len, read.get(r.doc_id, [])))
        read.setdefault(r.doc_id, []).append(np.frombuffer(r.ids, "<u4"))
    for r in docs.collect():
        ids = np.concatenate(read.pop(r.doc_id)).tolist()
        assert ids == [*encoding.encode(r.text or "", allowed_special="all"), 0]
    assert not read
    return len(sequences), sum(r.length for r in rows)


def test_stored_documents_come_back(spark):
    docs = spark.read.parquet(os.path.join(DATA_DIR, "sf0.001", "documents.parquet"))
    sequences, tokens = check(docs, pack_documents(docs, tokenizer_file()))
    assert sequences <= -(-tokens // 2048) + 1


def test_odd_rows(documents):
    docs = documents([(1, None), (2, ""), (3, "x"), (4, "word " * 2047), (5, "word " * 2048), (6, "word " * 9000)])
    check(docs, pack_documents(docs.withColumnRenamed("source", "length"), tokenizer_file()))
    assert pack_documents(documents([]), tokenizer_file()).collect() == []
    repeated = documents([(1, "same text"), (1, "same text")])
    places = {(r.sequence_id, r.offset) for r in pack_documents(repeated, tokenizer_file()).collect()}
    assert len(places) == 2
