"""The document pipeline on the test tables: what each stage drops, and what it leaves alone."""

from pyspark.sql import functions as F

import corpus_pipeline
from hotcube.llm.scratch import stored


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first()["text"]
    clean = docs.where("length(text) > 2000").first()
    # Rows made up for this test: a copy with other white space, a benchmark passage, and texts in no language.
    made = [(90_001, clean["text"].replace(" ", "\n")), (90_002, f"{clean['text'][:700]} {item}"), (90_003, None), (90_004, "1 2 3")]
    extra = spark.createDataFrame(made, "doc_id long, text string")
    docs = docs.unionByName(extra, allowMissingColumns=True).withColumn("gone", F.lit(1)).withColumn("row", F.lit("x"))
    before, kept = docs.count(), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        new = stored(stage(spark, docs, sf001), name)
        assert new.columns == docs.columns
        kept[name] = {r["doc_id"] for r in new.select("doc_id").collect()}
        docs = new
    assert len(kept["language_id"]) >= 0.99 * before and not kept["language_id"] & {90_003, 90_004}
    assert len({clean["doc_id"], 90_001} & kept["exact_dedup"]) <= 1
    assert 90_002 in kept["near_dedup"] and 90_002 not in kept["decontamination"]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == kept["decontamination"]


def test_one_of_a_repeated_row_stays(spark):
    rows = [(1, "one text that was delivered three times")] * 3 + [(None, "a text without an id")] * 2 + [(2, "something else")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.without_exact_copies, corpus_pipeline.without_near_copies):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2]


def test_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf001), name)
        assert docs.count() == 0
