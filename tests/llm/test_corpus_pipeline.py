"""The whole pipeline over a small stored corpus, and what each stage keeps."""

import os

import corpus_pipeline
from ordermart.llm.decontamination import find_copies
from ordermart.llm.near_duplicates import near_duplicate_groups
from ordermart.llm.secret_scan import scan
from tests.llm.conftest import DATA_DIR


def test_copies_of_80_percent_are_dropped(spark, documents):
    words = [f"w{i}" for i in range(104)]
    docs = documents([(1, " ".join(words)), (2, " ".join([*words[:86], "x"])), (3, "another text")])
    stage = dict(corpus_pipeline.STAGES)["near_duplicates"]
    assert sorted(r.doc_id for r in stage(spark, docs, "").collect()) == [1, 3]


def test_stages_keep_columns_and_do_their_work(spark):
    folder = os.path.join(DATA_DIR, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
    kept = {r.doc_id for r in docs.collect()}
    assert len(kept) > 50
    assert near_duplicate_groups(docs, percent=80).where("not kept").isEmpty()
    assert find_copies(docs, benchmark).isEmpty()
    assert scan(docs).where("size(base) > 0").isEmpty()
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept
