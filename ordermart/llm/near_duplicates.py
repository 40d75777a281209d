"""Near-duplicate documents by min-max hashing, confirmed on their full shingle sets."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.words import WordHashes, mix, shingle_set
from ordermart.session import scratch_path
from ordermart.sources.tables import read_table

#: Two documents are linked from this Jaccard similarity of their shingle sets on, in percent, if the caller names no other.
SIMILAR_PERCENT = 85
#: A band holds the minima and maxima of three permutations. Two documents that are 80 percent alike
#: share none of the 32 bands with a probability of 6 in 100,000, and at 85 percent 3 in 10 million.
BANDS, PERMUTATIONS_PER_BAND = 32, 3
#: Documents compared with one other document by a task before the rest go to another task.
GROUP = 256

_RANDOM = np.random.default_rng(20240229)
_TIMES = (_RANDOM.integers(0, 1 << 32, BANDS * PERMUTATIONS_PER_BAND, np.uint32) | np.uint32(1))[:, None]
_PLUS = _RANDOM.integers(0, 1 << 32, BANDS * PERMUTATIONS_PER_BAND, np.uint32)[:, None]
_JOIN = _RANDOM.integers(0, 1 << 63, 2 * PERMUTATIONS_PER_BAND, np.uint64) | np.uint64(1)


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """The least and the greatest value of a shingle set under each permutation.

    Each permutation is evaluated once for two values of the signature.
    """
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_TIMES), 0xFFFFFFFF, np.uint32)
    high = np.zeros(len(_TIMES), np.uint32)
    for at in range(0, len(x), 1024):
        values = x[at:at + 1024] * _TIMES + _PLUS
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate((low.reshape(BANDS, -1), high.reshape(BANDS, -1)), axis=1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for whole in batches:
        for at in range(0, whole.num_rows, 512):
            batch = whole.slice(at, 512)
            sizes, sums, mixes, bands = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), hashes)
                sizes.append(len(shingles))
                sums.append(shingles.sum(dtype=np.uint64))
                mixes.append(np.bitwise_xor.reduce(mix(shingles)))
                if len(shingles):
                    keys = min_max_signature(shingles).astype(np.uint64) @ _JOIN
                    bands.append(mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                else:
                    bands.append(np.empty(0, np.int64))
            offsets = np.concatenate(([0], np.cumsum([len(b) for b in bands]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(sums, np.uint64).view(np.int64)),
                pa.array(np.array(mixes, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(bands))),
            ], ["doc_id", "n_shingles", "set_sum", "set_mix", "bands"])


def _similar(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted so that each head comes before its members, the members that are similar to it."""
    hashes = WordHashes()
    head, head_set = None, np.empty(0, np.uint64)
    for batch in batches:
        found: tuple[list, list] = ([], [])
        heads, docs, texts = (batch.column(i) for i in range(3))
        for i in range(batch.num_rows):
            this, doc = heads[i].as_py(), docs[i].as_py()
            if this == doc:
                if head != this:
                    head, head_set = this, shingle_set(texts[i].as_py(), hashes)
                continue
            own = shingle_set(texts[i].as_py(), hashes)
            common = len(np.intersect1d(own, head_set, assume_unique=True))
            if 100 * common >= percent * (len(own) + len(head_set) - common):
                found[0].append(doc)
                found[1].append(this)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b"])


def _confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (doc, head) whose full shingle sets are similar enough, as links (a, b).

    A head with many members is sent to several tasks, each with a part of them.
    """
    tasks = pairs.groupBy("head").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("tasks"))
    members = pairs.join(tasks, "head").select("doc", "head", F.pmod(F.xxhash64("doc"), "tasks").cast("int").alias("task"))
    heads = tasks.select(F.col("head").alias("doc"), "head", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"))
    texts = docs.select(F.col("doc_id").alias("doc"), "text")
    return (
        texts.join(members.union(heads).hint("shuffle_hash"), "doc")
        .repartition("head", "task")
        .sortWithinPartitions("head", "task", F.col("doc") != F.col("head"))
        .select("head", "doc", "text")
        .mapInArrow(partial(_similar, percent), "a long, b long")
    )


def _undecided(shared: DataFrame, links: DataFrame, turn: int) -> DataFrame:
    """The rows (band, doc) of bands whose documents ``links`` don't connect, with ``of``, the component, and what is known of the band.

    That is n, its documents, rest, those outside its ``largest`` component, x and y, a digest of its documents, and a new head. Heads come first
    in one order of all documents, another one each turn, so that bands with common documents tend to have the same head.
    """
    groups = connected_components(links).withColumnRenamed("id", "doc")
    rows = shared.select("band", "doc").join(groups, "doc", "left")
    rows = rows.select("band", "doc", F.coalesce("component_id", "doc").alias("of"))
    parts = rows.groupBy("band", "of").agg(
        F.count("*").alias("n"), F.min(F.struct(F.xxhash64("doc", F.lit(turn)).alias("place"), "doc", "of")).alias("head"),
        F.bit_xor(F.xxhash64("doc")).alias("x"), F.bit_xor(F.xxhash64("doc", F.lit("y"))).alias("y"))
    bands = parts.groupBy("band").agg(
        F.sum("n").alias("n"), (F.sum("n") - F.max("n")).alias("rest"), F.max_by("of", F.struct("n", "of")).alias("largest"),
        F.min("head").alias("head"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    return rows.join(bands.where("rest > 0"), "band").checkpoint()


def _link_large_bands(shared: DataFrame, links: DataFrame, docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """``links`` with those that further heads of large bands give, and the rows of bands that are still undecided.

    Each turn compares the documents of a large band with one more of them, unless they are connected already. Among near-copies that
    leaves a fraction, so turns go on as long as each at least halves what is left.
    """
    before = None
    for turn in itertools.count():
        rows = _undecided(shared, links, turn)
        large = rows.where(F.col("rest") > GROUP)
        left = large.where("of <> largest").count()
        if not left or before and 2 * left > before:
            return links, rows
        pairs = large.where("of <> head.of").select("doc", F.col("head.doc").alias("head")).distinct()
        links = links.union(_confirm(pairs, docs, percent)).checkpoint()
        before = left


def _links_within(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the similar documents of each task, from rows sorted by task."""
    hashes = WordHashes()
    task, docs, sets = None, [], []
    for batch in itertools.chain(batches, [None]):
        found: list[tuple[int, int]] = []
        rows = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True) if batch else [(None, None, None)]
        for this, doc, text in rows:
            if this != task:
                found += connect(docs, sets, percent)
                task, docs, sets = this, [], []
            if this is not None:
                docs.append(doc)
                sets.append(shingle_set(text, hashes))
        a, b = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def connect(docs: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all similar documents: a link to an earlier one for each component that a document joins.

    Sizes of intersections are a product of the matrix that says which document has which shingle.
    """
    if len(docs) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(docs)), sizes)
    common = np.zeros((len(docs), len(docs)), np.float32)
    dense = np.cumsum(times > 1) - 1
    several = times[column] > 1
    row, column = row[several], dense[column[several]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, [at, at + 8192])
        has = np.zeros((len(docs), 8192), np.float32)
        has[row[a:b], column[a:b] - at] = 1
        common += has @ has.T
    similar = 100 * common >= percent * (sizes[:, None] + sizes - common)
    links, component = [], np.arange(len(docs))
    for i in range(1, len(docs)):
        for j in np.flatnonzero(similar[i, :i]):
            if component[i] != component[j]:
                links.append((docs[i], docs[j]))
                component[component == component[i]] = component[j]
    return links


def _compare_rest(rows: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links between documents of undecided bands that are in different components so far.

    In each band, the documents outside its largest component are compared with all others, part by part: a task
    gets one part of the former and one of the latter. Of bands with the same documents one is enough.
    """
    one_each = rows.groupBy("n", "x", "y").agg(F.min("band").alias("band")).select("band")
    rows = rows.join(one_each, "band", "left_semi").select(
        "band", "doc", "of", "largest", F.ceil(F.col("n") / GROUP).alias("parts"), F.ceil(F.col("rest") / GROUP).alias("others"))
    part = F.pmod(F.xxhash64("doc"), "parts")
    one = rows.select("doc", "band", part.alias("x"), F.explode(F.sequence(F.lit(0), F.col("others") - 1)).alias("y"))
    other = rows.where("of <> largest").select(
        "doc", "band", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("x"), F.pmod(F.xxhash64("doc", F.lit(1)), "others").alias("y"))
    tasks = one.union(other).distinct().select("doc", F.concat_ws(" ", "band", "x", "y").alias("task"))
    texts = docs.select(F.col("doc_id").alias("doc"), "text").join(tasks.hint("shuffle_hash"), "doc")
    return texts.repartition("task").sortWithinPartitions("task", "doc").select("task", "doc", "text").mapInArrow(
        partial(_links_within, percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that chains of similar pairs connect.

    A pair is similar if its shingle sets are at least ``percent`` percent alike.
    Documents with equal shingle sets form a class, and one of each class goes on.
    Those that share a band are candidates. In each band all others are compared with
    the first one, and in large bands that this doesn't connect with further ones. In bands that
    are still not connected, the documents outside the largest group are compared with
    all others in blocks. So no two documents of a band go uncompared unless already
    connected, no pairs are listed, and a band full of copies costs a few comparisons for each copy.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group)
    and kept (whether doc_id is that one), one row per row of ``docs``. NULL and empty texts are linked with
    nothing. Rows that repeat a doc_id are one document for the group. A NULL doc_id
    has a NULL component_id and is kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    path = scratch_path(spark, "signatures")
    docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_sum long, set_mix long, bands array<long>"
    ).write.parquet(path)
    signed = spark.read.parquet(path)
    equal = ["n_shingles", "set_sum", "set_mix"]
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*equal).agg(F.min("doc_id").alias("first"))
    firsts = signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    bands = firsts.select(F.col("doc_id").alias("doc"), F.explode("bands").alias("band"))

    heads = bands.groupBy("band").agg(F.min("doc").alias("head"), F.max("doc").alias("top")).where("head < top").drop("top")
    shared = bands.join(heads, "band").where("doc <> head").select("band", "doc", "head").checkpoint()
    links = _confirm(shared.select("doc", "head").distinct(), docs, percent).checkpoint()
    links, undecided = _link_large_bands(shared, links, docs, percent)
    links = links.union(_compare_rest(undecided, docs, percent)).checkpoint()
    groups = connected_components(links).select(F.col("id").alias("first"), "component_id")
    grouped = classes.join(groups, "first", "left").select(*equal, F.coalesce("component_id", "first").alias("component_id"))
    found = signed.select("doc_id", *equal).join(grouped, equal, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs``, with all its columns, with one document of each group: the one with the smallest doc_id."""
    dropped = near_duplicate_groups(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose sets of five-word shingles are at least 85 percent alike, through any chain of links."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), percent=85)
