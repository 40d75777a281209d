"""Byte-level BPE token ids of whole texts, for use inside Spark tasks."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
import tokenizers

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _bytes_of_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding in a byte-level BPE ``tokenizer.json`` file; its added tokens count as special."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    byte = _bytes_of_letters()
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _patient_encoding(path: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(path)


def token_ids(path: str, text: str) -> np.ndarray:
    """The ids of a text by the ``tokenizer.json`` file at ``path``.

    The fast encoder gives up on very long runs of white space; such a text takes a slower one, with the same ids.
    """
    try:
        return load_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_patient_encoding(path).encode(text, add_special_tokens=False).ids, np.uint32)
