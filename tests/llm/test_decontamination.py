"""Benchmark copies, exact and edited, against plain edit distances."""

import random

from ordermart.llm.decontamination import EDITS, RECALL, drop_copies, find_copies, least_edits

BENCHMARK = [
    (1, "Which of these metals conducts electricity better than copper at room temperature?"),
    (2, "A farmer has seventeen sheep and all but nine of them run away before breakfast."),
    (3, "too short"), (6, "\u6c34\u5728\u591a\u5c11\u5ea6\u65f6\u4f1a\u7ed3\u6210\u51b0\u5462"), (4, None), (None, "an item without any number is never reported here"), (5, ""),
]


def plain_edits(item, text):
    """Edit distance to the closest substring, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row, before = [i], row
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return min(row)


def test_least_edits():
    rng = random.Random(4)
    for _ in range(200):
        item, text = (bytes(rng.choices(b"abc", k=rng.randint(1, n))) for n in (12, 40))
        assert least_edits(item, text) == plain_edits(item, text)


def test_copies_are_found_and_others_left(spark, documents):
    benchmark = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    first, second = BENCHMARK[0][1], BENCHMARK[1][1]
    filler = "plain words about gardens and rivers that no question mentions " * 40
    rows = [
        (1, first), (2, filler + first.upper().replace(" ", ", ") + filler), (3, filler + second.replace("farmer", "farner").replace("nine", "nin")),
        (4, first + " " + second), (5, filler), (6, None), (7, ""), (8, "Which of these metals is the cheapest?"), (9, "too short"), (10, filler * 100 + second),
        (1, first), (11, "it is too short"), (12, "\u95ee\u9898 " + BENCHMARK[3][1].replace("\u591a", "\u51e0") + " \u8c22\u8c22"),
    ]
    docs = documents(rows).withColumnRenamed("source", "edits")
    found = sorted(map(tuple, find_copies(docs, benchmark).collect()))
    assert [r[:2] for r in found] == [(1, 1), (1, 1), (2, 1), (3, 2), (4, 1), (4, 2), (9, 3), (10, 2), (12, 6)]
    assert [edits for doc, _, edits in found if doc in (1, 2, 4, 10)] == [0] * 6
    kept = drop_copies(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [5, 6, 7, 8, 11]


def edited(text, edits, rng):
    """``text`` after so many random edits."""
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at:at + rng.randrange(2)] = rng.choice(["", rng.choice("abcdefghijklmnopqrstuvwxyz")])
    return "".join(chars)


def test_recall_over_random_edits(spark, documents):
    rng = random.Random(11)
    parts = "an ber co der est fi gan hol in ju kel lo mi nor os pra qui ras ti um ver wi".split()
    words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(2000)]  # made-up words
    items = [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(150)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    around = " ".join(rng.choices(words, k=80))
    for share in (0.05, 0.1, 0.15, EDITS):
        texts = [f"{around} {edited(item, int(share * len(item)), rng)} {around}" for item in items * 2]
        copies = {i for i, text in enumerate(texts) if least_edits(items[i % 150].encode(), " ".join(text.split()).encode()) <= int(EDITS * len(items[i % 150]))}
        found = {r.doc_id for r in find_copies(documents(list(enumerate(texts))), benchmark).collect() if r.item_id == r.doc_id % 150}
        assert len(copies) > 250
        assert len(copies & found) >= RECALL * len(copies), share


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    assert find_copies(documents([]), benchmark).collect() == []
    assert find_copies(documents([(1, BENCHMARK[0][1])]), benchmark.limit(0)).collect() == []
    assert drop_copies(documents([(1, BENCHMARK[0][1])]), benchmark.limit(0)).count() == 1
