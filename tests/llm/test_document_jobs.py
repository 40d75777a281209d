"""Columns of the jobs over stored documents and pages, each against a plain statement of its meaning."""

import binascii
import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermart.llm.language_id import document_languages
from ordermart.llm.packing import packed_documents, tokenizer_file
from ordermart.llm.secret_scan import document_secrets
from ordermart.llm.sharding import shard_documents
from ordermart.llm.url_filter import page_verdicts
from tests.llm.conftest import DATA_DIR, by_id

FOLDER = os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="module")
def stored(spark):
    return {r.doc_id: r for r in spark.read.parquet(f"{FOLDER}/documents.parquet").collect()}


def test_shards(spark, stored):
    found, slots = by_id(shard_documents(spark, FOLDER)), defaultdict(list)
    assert found.keys() == stored.keys()
    for i, r in found.items():
        text = (stored[i].text or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 8, binascii.crc32(text), "rows", None)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_packed_pieces(spark, stored):
    tokenizer, pieces, places = Tokenizer.from_file(tokenizer_file()), defaultdict(list), defaultdict(list)
    for r in packed_documents(spark, FOLDER).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == stored.keys()
    for i, own in pieces.items():
        ids, at = np.array([*tokenizer.encode(stored[i].text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for n, r in enumerate(sorted(own, key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (n, at, binascii.crc32(ids[at:at + r.length].tobytes()))
            assert r.length == 2048 or n == 0
            at += r.length
        assert at == len(ids)
    for own in places.values():
        edges = np.cumsum([0, *[length for _, length in sorted(own)]])
        assert [offset for offset, _ in sorted(own)] == edges[:-1].tolist() and edges[-1] <= 2048


def patterned_secrets(text):
    """kind and place of each secret that a pattern finds, in order."""
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assign, text) if len(m[1]) >= 6]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_patterned_secrets(spark, stored):
    found = by_id(document_secrets(spark, FOLDER))
    assert found.keys() == stored.keys()
    for i, r in found.items():
        base = [told for *_, told in patterned_secrets(stored[i].text or "")]
        kinds = Counter(told.split(":")[0] for told in base)
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert not Counter(base) - Counter(r.spans.split(","))
    assert any(r.n_assign + r.n_access + r.n_hex for r in found.values())


def test_languages_of_held_out_documents(spark, stored):
    found = by_id(document_languages(spark, FOLDER))
    assert found.keys() == stored.keys()
    assert all(r.held_out == (binascii.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 for i, r in found.items())
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, stored[i].text or ""))) for i, r in found.items())
    held = [r.lang_pred == stored[i].lang for i, r in found.items() if r.held_out and stored[i].lang and r.lang_pred != "und"]
    assert sum(held) >= 0.97 * len(held) > 0


def test_page_rules(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    found = by_id(page_verdicts(spark, FOLDER))
    for page in spark.read.parquet(f"{FOLDER}/pages.parquet").collect():
        host, path = re.match(r"(?s)[^:]*://([^/?#]*)([^?#]*)", page.url).groups()
        host = host.lower()
        fits = [r for r in rules if f".{host}".endswith("." + r[:r.index("/")]) and path.startswith(r[r.index("/"):])]
        r = found[page.page_id]
        assert (r.host, r.path, r.rule) == (host, path, max(fits, key=len, default=None))
        assert r.verdict == rules[r.rule] if r.rule else r.verdict in ("allow", "block")
