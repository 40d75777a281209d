"""Finding benchmark items in documents, also where a copy was edited."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.tables import read_table

#: A passage is a copy of an item if at most this share of the item's characters has to be edited.
EDITS = 0.2
#: Items with fewer words, and fewer bytes, stand in many texts by chance. Only a text that is nothing else is a copy of one.
LEAST_WORDS, LEAST_BYTES = 5, 24
#: At least this share of the copies with random edits, up to EDITS, is to be found.
RECALL = 0.99
#: Characters in the runs that a copy and its item are matched by. Items of fewer than SHORT characters have too few runs
#: that edits leave whole, and are matched by shorter ones.
RUN, SHORT_RUN, SHORT = 5, 3, 80
#: Share of an item's runs that are looked for, those rarest in the benchmark, and the share of them that a copy has at least.
RARE, SHARE = 0.5, 0.2
#: Runs are hashed to so many bits.
BITS = 20
#: Bytes of benchmark text searched for at once, and of documents; matches counted at once.
PART_BYTES, TEXT_BYTES, MATCHES = 1 << 20, 1 << 16, 1 << 21
#: Bytes of benchmark text that tasks hold at a time; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20

_SPACES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in lower case, without punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_SPACES).split()


def runs_of(text: bytes, size: int) -> np.ndarray:
    """The hashed run of ``size`` characters at each place of a text."""
    chars = np.frombuffer(text, np.uint8)
    many = max(0, len(chars) - size + 1)
    runs = np.zeros(many, np.uint64)
    for i in range(size):
        runs <<= np.uint64(8)
        runs |= chars[i:i + many]
    runs *= np.uint64(0x9E3779B97F4A7C15)
    runs >>= np.uint64(64 - BITS)
    return runs.view(np.int64)


def too_different(item: bytes, text: bytes, edits: int) -> bool:
    """Whether ``text`` has too few of an item's runs of characters to hold it with ``edits`` edits.

    An edit changes one run for each of its characters at most, so the others stand in any copy. This never rules out a copy,
    and costs a fraction of an edit distance.
    """
    for size in (3, 2):
        have, need = (np.bincount(runs_of(x, size) & 4095, minlength=4096) for x in (text, item))
        if np.minimum(have, need).sum() < len(item) - size + 1 - size * edits:
            return True
    return False


def least_edits(item: bytes, text: bytes) -> int:
    """The edit distance between ``item`` and the substring of ``text`` closest to it."""
    if item in text:
        return 0
    places: dict[int, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    last, every = 1 << (len(item) - 1), (1 << len(item)) - 1
    up, down, edits = every, 0, len(item)
    least = edits
    for char in text:
        equal = places.get(char, 0)
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | (every & ~(across | up)), up & across
        edits += bool(more & last) - bool(less & last)
        least = min(least, edits)
        more, less = more << 1 & every, less << 1 & every
        diagonal = equal | down
        up, down = less | (every & ~(diagonal | more)), more & diagonal
    return least


class _Part:
    """The runs of some benchmark items, with their places.

    A run that stands at place t of a text and at place o of an item puts the item's start at t - o. Edits
    move these starts by EDITS of the item's length at most, so all runs that a copy kept fall into two neighbouring
    bins of that width. Each item has its own bins, one after the other.
    """

    def __init__(self, texts: list[bytes], size: int):
        self.size = size
        self.lengths = np.array([len(t) for t in texts])
        self.edits = (EDITS * self.lengths).astype(int)
        self.shifts = np.array([max(3, int(k).bit_length()) for k in self.edits])
        self.overlap = int((self.lengths + self.edits).max())
        self.chunk = max(TEXT_BYTES, 4 * self.overlap)
        bins = (self.chunk + self.lengths >> self.shifts) + 2
        self.firsts = np.cumsum(bins) - bins
        runs = [runs_of(t, size) for t in texts]
        if size == RUN:
            often = np.bincount(np.concatenate(runs), minlength=1 << BITS)
            places = [np.lexsort((r, often[r]))[:int(np.ceil(RARE * len(r)))] for r in runs]
            least = np.ceil([SHARE * len(p) for p in places])
        else:  # an edit changes as many runs as they have characters, and the others stay
            places = [np.arange(len(r)) for r in runs]
            least = self.lengths - size + 1 - size * self.edits
        self.least = np.repeat(np.maximum(1, least).astype(np.int64), bins)
        self.least[self.firsts + bins - 1] = np.iinfo(np.int64).max
        item = np.repeat(np.arange(len(texts)), [len(p) for p in places])
        every = np.concatenate([r[p] for r, p in zip(runs, places, strict=True)])
        place = np.concatenate(places)
        order = np.argsort(every, kind="stable")
        item, place = item[order], place[order]
        self.many = np.bincount(every, minlength=1 << BITS).astype(np.int32)
        self.begin = (np.cumsum(self.many) - self.many).astype(np.int32)
        self.start = (self.lengths[item] - place).astype(np.int32)
        self.shift, self.first = self.shifts[item].astype(np.int32), self.firsts[item].astype(np.int32)

    def candidates(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Items, and the part of ``text``, from and to, that may hold a copy of each."""
        runs = runs_of(text, self.size)
        for at in range(0, max(1, len(runs) - self.overlap), self.chunk - self.overlap):
            here = runs[at:at + self.chunk]
            many = self.many[here]
            places = np.flatnonzero(many)
            many, begin = many[places], self.begin[here[places]]
            total = np.cumsum(many, dtype=np.int64)
            counts = np.zeros(len(self.least), np.int64)
            cuts = np.searchsorted(total, np.arange(0, int(total[-1]) if len(total) else 0, MATCHES))
            for a, b in pairwise([*cuts, len(places)]):
                before = total[a:b] - many[a:b]
                each = np.repeat((begin[a:b] - (before - before[:1])).astype(np.int32), many[a:b])
                each += np.arange(len(each), dtype=np.int32)
                bins = np.repeat(places[a:b].astype(np.int32), many[a:b])
                bins += self.start[each]
                bins >>= self.shift[each]
                bins += self.first[each]
                counts += np.bincount(bins, minlength=len(counts))
            counts[:-1] += counts[1:]
            for n in np.flatnonzero(counts >= self.least):
                item = int(np.searchsorted(self.firsts, n, "right")) - 1
                length, edits, shift = int(self.lengths[item]), int(self.edits[item]), int(self.shifts[item])
                start = at + (int(n - self.firsts[item]) << shift) - length
                yield item, start - edits, start + (2 << shift) + length + edits


class _Index:
    """Benchmark items in parts that are searched for one after the other."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        self.parts = []
        texts = [(item_id, words_of(text)) for item_id, text in items]
        texts = [(item_id, b" ".join(words), len(words) < LEAST_WORDS) for item_id, words in texts]
        self.short: dict[bytes, list[int]] = {}
        for item_id, text, few in texts:
            if few and 0 < len(text) < LEAST_BYTES:
                self.short.setdefault(text, []).append(item_id)
        texts = [(item_id, text) for item_id, text, few in texts if not few or len(text) >= LEAST_BYTES]
        for size, some in ((RUN, [t for t in texts if len(t[1]) >= SHORT]), (SHORT_RUN, [t for t in texts if len(t[1]) < SHORT])):
            part = np.cumsum([len(text) for _, text in some]) // PART_BYTES
            for n in np.unique(part):
                ids, own = zip(*(t for t, p in zip(some, part, strict=True) if p == n), strict=True)
                self.parts.append((ids, own, _Part(own, size)))

    def search(self, texts: list[str | None]) -> list[dict[int, int]]:
        """For each text the items copied in it, with the number of edits."""
        plain = [b" ".join(words_of(text)) for text in texts]
        copied = [dict.fromkeys(self.short.get(text, ()), 0) for text in plain]
        ends = np.cumsum([len(text) + 1 for text in plain])
        joined = b"\0".join(plain)
        for ids, items, part in self.parts:
            for n, start, end in part.candidates(joined):
                item, most = items[n], int(EDITS * len(items[n]))
                for row in range(*np.searchsorted(ends, [max(0, start), min(end, len(joined))], "right") + [0, 1]):
                    if row == len(texts) or copied[row].get(ids[n]) == 0:
                        continue
                    base = int(ends[row]) - len(plain[row]) - 1
                    part_of_text = plain[row][max(0, start - base):max(0, end - base)]
                    if too_different(item, part_of_text, most):
                        continue
                    edits = least_edits(item, part_of_text)
                    if edits <= most:
                        copied[row][ids[n]] = min(edits, copied[row].get(ids[n], edits))
        return copied


@lru_cache(maxsize=2)
def _index(items: tuple[tuple[int, str], ...]) -> _Index:
    return _Index(items)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The items in blocks of about BLOCK_BYTES at most."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for i in range(blocks):
        yield tuple(map(tuple, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).collect()))


def _in_tasks(items: tuple, result: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(items)
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                yield result(batch, index.search([text.as_py() for text in batch.column("text")]))
    return run


def _pairs(batch: pa.RecordBatch, copied: list[dict[int, int]]) -> pa.RecordBatch:
    found = [(i, item, edits) for i, items in enumerate(copied) for item, edits in items.items()]
    rows, items, edits = zip(*found, strict=True) if found else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(rows, pa.int32())), pa.array(items, pa.int64()), pa.array(edits, pa.int32())],
        ["doc_id", "item_id", "edits"])


def _clean(batch: pa.RecordBatch, copied: list[dict[int, int]]) -> pa.RecordBatch:
    return batch.filter(pa.array([not items for items in copied], pa.bool_()))


def find_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The items of ``benchmark`` (item_id, text) that documents of ``docs`` (doc_id, text) hold a copy of.

    Case and punctuation don't count. A part of a document that has enough short runs of characters in common with an
    item, in about the same order, is a candidate, wherever the edits are; an exact edit distance to the whole item decides.
    Of copies with random edits, RECALL is found at least. Nothing is shuffled: tasks hold the benchmark in blocks of a bounded size.

    Returns doc_id, item_id and edits, one row for each item in a document. NULL and empty texts hold none,
    and short items are only found as whole texts. Repeated documents are reported each; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, edits int"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark):
        found = found.union(docs.select("doc_id", "text").mapInArrow(_in_tasks(items, _pairs), schema))
    return found


def drop_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, with all its columns, without the documents that hold a copy of an item of ``benchmark``."""
    for items in _blocks(benchmark):
        docs = docs.mapInArrow(_in_tasks(items, _clean), docs.schema)
    return docs


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find every document that holds a benchmark item, and which."""
    return find_copies(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
