"""Licence texts found in spite of changes that don't matter."""

from pathlib import Path

import pytest

from ordermart.llm.license_texts import LICENSES, NAMES, NOTICES
from ordermart.llm.licenses import find_licenses, known_digests
from tests.llm.conftest import by_id


def test_whole_texts_and_lines(spark, documents):
    spdx, text = LICENSES[0]
    name_spdx, name = NAMES[0]
    changed = "Copyright (c) 1999 A. Maker\n\n" + text.upper().replace(" ", "  ").replace(",", " ,")
    rows = [
        (1, text), (2, changed), (3, text + "\nand one more condition that nobody knows"),
        (4, f"some code\n# {NOTICES[0].format(name)}\nmore code"), (5, "a text about licences"), (6, None), (7, ""), (8, "\n\n"),
        (9, "word " * 50_000), (None, text), (None, text),
    ]
    found = by_id(find_licenses(documents(rows).withColumnRenamed("source", "digest"), known_digests(spark)))
    assert {i for i, r in found.items() if r.whole_text} == {1, 2, None}
    assert found[1].licenses == found[2].licenses == found[None].licenses
    assert spdx in found[1].licenses
    assert found[4].licenses == [name_spdx] and found[4].n_lines == 1 and not found[4].whole_text
    assert not found.keys() & {5, 6, 7, 8, 9}


def test_titled_texts_and_file_headers(spark, documents):
    texts = dict(LICENSES[:6])
    rows = [
        (1, "BSD 3-Clause License\n\nCopyright (c) 2020, A. Maker\nAll rights reserved.\n" + texts["BSD-3-Clause"]),
        (2, "ISC License\n\nCopyright (c) 2020 A. Maker\n" + texts["ISC"]),
        (3, '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance\ncode'),
    ]
    found = by_id(find_licenses(documents(rows), known_digests(spark)))
    assert {i: (r.licenses, r.whole_text) for i, r in found.items()} == {
        1: (["BSD-3-Clause"], True), 2: (["ISC"], True), 3: (["Apache-2.0"], False)}


PUBLISHED = Path("/usr/share/common-licenses")


@pytest.mark.skipif(not PUBLISHED.is_dir(), reason="needs the licence texts that Debian installs")
def test_published_texts(spark, documents):
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-3": "LGPL-3.0-only",
             "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    rows = [(i, (PUBLISHED / name).read_text()) for i, name in enumerate(files)]
    found = by_id(find_licenses(documents(rows), known_digests(spark)))
    assert [(found[i].whole_text, spdx in found[i].licenses) for i, spdx in enumerate(files.values())] == [(True, True)] * 6


def test_empty_table(spark, documents):
    assert find_licenses(documents([]), known_digests(spark)).collect() == []
