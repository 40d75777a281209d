"""Shards: equal sizes, gapless slots, and the same mix of sources in each."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ordermart.llm.sharding import interleave


def test_every_shard_has_the_mixture(spark):
    source = F.when(F.col("id") % 10 < 6, "hot").when(F.col("id") % 10 < 9, "warm")  # one row in ten has no source
    rows = interleave(spark.range(1003).withColumn("source", source), "id", "source", 7).collect()
    assert sorted(r.id for r in rows) == list(range(1003))
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r.shard].append(r.slot)
        mixture[r.shard][r.source] += 1
    assert sorted(slots) == list(range(7))
    assert {len(s) for s in slots.values()} <= {143, 144}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for name, total in Counter(r.source for r in rows).items():
        assert all(abs(of[name] - total / 7) <= 2 for of in mixture.values())


def test_odd_rows(spark, documents):
    docs = documents([(1, "a"), (1, "a"), (None, None), (None, None), (2, "")]).withColumnRenamed("lang", "shard")
    dealt = interleave(docs, "doc_id", "source", 3)
    assert dealt.columns == ["doc_id", "text", "source", "n_chars", "shard", "slot"]
    places = [(r.shard, r.slot) for r in dealt.collect()]
    assert len(places) == len(set(places)) == 5
    assert interleave(documents([]), "doc_id", "source", 3).collect() == []


def test_seed_decides_the_order(spark):
    rows = spark.range(200).withColumn("source", F.lit("s"))
    one, same, other = ([tuple(r) for r in interleave(rows, "id", "source", 4, seed).orderBy("id").collect()] for seed in (1, 1, 2))
    assert one == same != other
