"""Prefix trie of conversations: which first turns they share, and how much text a cache of prefixes saves.

Identical conversations collapse into one weighted sequence with a list of those that end there. Only distinct
sequences are cut into prefixes; sums over their prefixes give every node's numbers, so no subtree is ever walked.
A prefix is known by its depth and 128 bits that combine the digests and places of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import checkpoint_root

#: Turns of one conversation, and ids of one list, that a task takes at once, as a power of two.
BLOCK = 12
NODE = ["depth", "x", "y"]


def _running(rows: DataFrame, block: Column, order: list[Column], xors: list[str], sums: list[str]) -> DataFrame:
    """Replace columns by their running totals in each conversation.

    ``block`` rises with ``order`` and cuts long conversations into parts for several tasks; only totals of parts are added up in order.
    """
    rows = rows.withColumn("block", block)
    totals = [F.bit_xor(c).alias(f"before_{c}") for c in xors] + [F.sum(c).alias(f"before_{c}") for c in sums]
    parts = rows.groupBy("conv_id", "block").agg(*totals)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "block", *[F.bit_xor(f"before_{c}").over(earlier).alias(f"before_{c}") for c in xors],
                         *[F.sum(f"before_{c}").over(earlier).alias(f"before_{c}") for c in sums])
    parts = parts.where(F.col(f"before_{sums[0]}").isNotNull())
    within = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({c: F.bit_xor(c).over(within) for c in xors} | {c: F.sum(c).over(within) for c in sums})
    before = {c: F.coalesce(F.col(f"before_{c}"), F.lit(0)) for c in xors + sums}
    return rows.join(parts, ["conv_id", "block"], "left").withColumns(
        {c: F.col(c).bitwiseXOR(before[c]) for c in xors} | {c: F.col(c) + before[c] for c in sums}
    ).drop("block", *[f"before_{c}" for c in xors + sums])


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Place, digest and length of each turn of ``conversations`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, NULL first; those with an equal one by their digests. A NULL role or text counts as empty.
    Rows without a conv_id are left out, repeated rows are repeated turns, other columns are ignored.
    Returns conv_id, place (from 0), digest (SHA-256 of role and text) and n_chars.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)).alias("digest"),
        F.length(text).cast("long").alias("n_chars"), F.lit(1).cast("long").alias("place"))
    block = F.coalesce(F.shiftright(F.col("turn").cast("long"), BLOCK), F.lit(-(2**62)))
    ordered = _running(turns, block, [F.col("turn").asc_nulls_first(), F.col("digest")], [], ["place"])
    return ordered.select("conv_id", (F.col("place") - 1).alias("place"), "digest", "n_chars")


def _list_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conv_ids of each sequence (depth, x, y), ascending.

    Blocks of ids are joined in parallel; one task then only runs over a sequence's blocks, and holds none of them.
    """
    blocks = members.groupBy(*NODE, F.shiftright("conv_id", BLOCK).alias("block")).agg(
        F.concat_ws(",", F.array_sort(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")], strict=True):
                if key != node:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield rows(done)
        yield rows([(*node, digest.hexdigest())] if node else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = zip((*NODE, "ends_sha256"), (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)
        return pa.RecordBatch.from_pydict({c: pa.array([d[i] for d in done], kind) for i, (c, kind) in enumerate(kinds)})

    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids").mapInArrow(
        digests, "depth long, x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, place, digest, n_chars), as numbered_turns gives them.

    A node of depth d is a sequence of d first turns; all conversations that start with it are its members. ``conversations``
    (conv_id) names conversations that may have no turns; these are members of the root alone. Returns for each node:
    conv_id, its smallest member; depth; parent_conv_id, that of the node above (NULL for the root); n_convs, its members; n_children;
    n_leaves, nodes without children at or below it; saved_tokens, the characters that members needn't send anew if each node at or below
    it is kept once; ends_sha256, the digest of the comma-joined conv_ids that end here. Without conversations there are no nodes.
    """
    checkpoint_root(turns.sparkSession)
    tagged = turns.select("conv_id", (F.col("place") + 1).alias("depth"), "n_chars", F.xxhash64("place", "digest").alias("x"),
                          F.xxhash64("digest", "place").alias("y")).checkpoint()
    ids = (tagged if conversations is None else conversations.where("conv_id is not null")).select("conv_id").distinct()
    whole = tagged.union(ids.selectExpr("conv_id", "0L", "0L", "0L", "0L")).groupBy("conv_id").agg(
        F.max("depth").alias("depth"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("n_chars").alias("total")).checkpoint()

    # Identical conversations become one sequence, named after the smallest.
    sequences = whole.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("total").alias("total"))
    sequences = sequences.join(_list_digests(whole), NODE).checkpoint()
    of_sequence = sequences.select("conv_id", F.col("depth").alias("turns"), "weight", "total")
    until = _running(tagged.join(of_sequence.select("conv_id"), "conv_id").withColumn("until", F.col("n_chars")),
                     F.shiftright("depth", BLOCK), [F.col("depth")], ["x", "y"], ["until"])
    root = of_sequence.selectExpr("conv_id", "0L as depth", "0L as before", "0L as x", "0L as y")
    prefixes = root.unionByName(until.select("conv_id", "depth", (F.col("until") - F.col("n_chars")).alias("before"), "x", "y"))
    prefixes = prefixes.join(of_sequence, "conv_id").checkpoint()

    # A node belongs to the sequence with its smallest member: to each sequence belong the nodes from some depth on, or none.
    nodes = prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("owner"), F.max(F.col("turns") > F.col("depth")).alias("goes_on")).checkpoint()
    leaves = sequences.join(nodes.where("goes_on"), NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    own = F.col("owner") == F.col("conv_id")
    owned = prefixes.join(nodes, NODE).groupBy("conv_id").agg(
        F.min(F.when(own, F.struct("depth", "before"))).alias("since"), F.max(F.when(~own, F.struct("depth", "owner"))).alias("above"))
    owned = owned.select("conv_id", F.col("since.depth").alias("since"), F.col("since.before").alias("since_before"), F.col("above.owner").alias("above"))
    by_sequence = owned.join(leaves, "conv_id", "left").join(sequences.select("conv_id", "ends_sha256"), "conv_id")

    below = F.col("total") - F.col("before")
    mine = F.col("depth") >= F.col("since")
    kept_once = F.when(mine, below).otherwise(F.coalesce(F.col("total") - F.col("since_before"), F.lit(0)))
    next_mine = (F.col("depth") + 1 >= F.col("since")) & (F.col("depth") < F.col("turns"))
    empty = hashlib.sha256().hexdigest()
    return prefixes.join(by_sequence, "conv_id").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.max(F.when(mine & (F.col("depth") > 0), F.when(F.col("depth") > F.col("since"), F.col("conv_id")).otherwise(F.col("above")))).alias("parent_conv_id"),
        F.sum("weight").alias("n_convs"),
        F.count_if(next_mine).alias("n_children"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * below - kept_once).alias("saved_tokens"),
        F.coalesce(F.max(F.when(F.col("depth") == F.col("turns"), F.col("ends_sha256"))), F.lit(empty)).alias("ends_sha256"),
    ).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
