"""Language identification on documents it hasn't learned from."""

import os

from pyspark.sql import functions as F

from ordermart.llm.language_id import HELD_OUT, document_languages, drop_unknown, identify, train
from tests.llm.conftest import DATA_DIR, by_id


def test_held_out_accuracy(spark):
    folder = os.path.join(DATA_DIR, "sf0.01")
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    held_out = [r for r in document_languages(spark, folder).collect() if r.held_out and langs[r.doc_id] and r.lang_pred != "und"]
    assert len(held_out) > 100
    assert sum(r.lang_pred == langs[r.doc_id] for r in held_out) >= 0.95 * len(held_out)


def test_odd_rows(spark, documents):
    labelled = spark.createDataFrame(
        [(i, text, lang) for i, (text, lang) in enumerate(20 * [
            ("the house on the hill is old", "en"), ("das alte Haus steht auf dem Berg", "de"), (None, "en"), ("12", "de"), ("no label", None)])],
        "doc_id long, text string, lang string")
    classifier = train(labelled)
    assert classifier.languages == ["de", "en"]
    rows = [(1, None), (2, ""), (3, "12 !?"), (4, "the old house is on the hill " * 9000), (5, "DAS HAUS AUF DEM BERG"), (5, "DAS HAUS AUF DEM BERG"), (None, "the hill")]
    found = sorted(map(tuple, identify(documents(rows), classifier).collect()), key=str)
    assert [r[:2] for r in found] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (5, "de"), (None, "en")]
    assert all(0 <= score <= 1 for *_, score in found) and found[0][2] == 0
    kept = drop_unknown(documents(rows).withColumnRenamed("source", "score"), classifier)
    assert kept.columns == ["doc_id", "text", "lang", "score", "n_chars"]
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [4, 5, 5, None]


def test_texts_in_unknown_languages_are_dropped(spark, documents):
    docs = spark.read.parquet(os.path.join(DATA_DIR, "sf0.1", "documents.parquet")).where("lang is not null and length(text) > 20")
    learned, held_out = docs.where(f"not {HELD_OUT}"), docs.where(HELD_OUT).cache()
    classifier = train(learned)
    assert drop_unknown(held_out, classifier).count() >= 0.995 * held_out.count()
    others = [
        "Η γρήγορη αλεπού πηδάει πάνω από το σκυλί", "Быстрая лиса прыгает через ленивую собаку", "敏捷的狐狸跳过了懒狗",
        "xqzv kjwq pfxg zzvk qwxj vbkq hjxz wqpk", "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan",
    ]
    assert drop_unknown(documents(list(enumerate(others))), classifier).isEmpty()
    for lang in ("fr", "de", "es"):
        foreign = held_out.where(F.col("lang") == lang)
        left = drop_unknown(foreign, train(learned.where(F.col("lang") != lang))).count()
        assert left <= 0.05 * foreign.count(), lang


def test_nothing_to_learn_from(documents):
    classifier = train(documents([]))
    assert by_id(identify(documents([(1, "a text")]), classifier))[1].lang_pred == "und"
