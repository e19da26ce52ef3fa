"""Tables that hold more than an operator asks for: columns named like its own, missing values and very long texts."""

import os
import random

import pytest
from pyspark.sql import functions as F

from hotcube.llm.chat import prefix_trees
from hotcube.llm.decontamination import benchmark_hits
from hotcube.llm.exact import exact_copies
from hotcube.llm.language import detected_language, fit_language_models
from hotcube.llm.packing import pack
from hotcube.llm.passages import shared_passages
from hotcube.llm.repair import audits, repaired
from hotcube.llm.simhash import near_copies
from hotcube.llm.urls import filtered
from hotcube.llm.vectors import near_vectors

#: Names that operators give to columns of their own or return.
OWN_NAMES = ["row", "found", "doc", "words", "keys", "name", "at", "part", "size", "n", "digest", "fingerprint", "mask", "root",
             "least_id", "component_id", "keep_id", "kept", "group_size", "chars", "start", "length", "source", "seed", "node",
             "rank", "place", "path", "conversation", "member", "pattern", "lists", "blocked", "audit", "vector", "cell"]


def results(rows):
    return sorted(map(str, rows.collect()))


def with_own_names(table):
    return table.withColumns({name: F.lit("other") for name in OWN_NAMES if name not in table.columns})


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    # Made-up words; one text of 60,000 words is there twice, the second time with another end.
    long = " ".join(f"w{rng.randrange(5000)}" for _ in range(60_000))
    short = " ".join(f"v{k}" for k in range(80))
    rows = [(1, long), (2, long + " end"), (3, short), (4, short), (5, None), (6, ""), (None, "a lone line"), (None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en"))


def hits(docs):
    items = docs.where("doc_id = 3 or text is null").select(F.col("doc_id").alias("item_id"), "text", F.lit(1).alias("doc"))
    return benchmark_hits(docs, items).select("doc.doc_id", "found")


def pieces(docs):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, tokenizer, end_id=2).pieces.select("doc_id", "start", "length", "doc_tokens")


def languages(docs):
    models = fit_language_models(docs.where("doc_id = 3"))
    return docs.select("doc_id", detected_language(F.col("text"), models)["lang"])


@pytest.mark.parametrize("operator, least_rows", [
    (exact_copies, 8), (near_copies, 8), (shared_passages, 2), (hits, 8), (pieces, 8), (languages, 8)])
def test_documents(docs, operator, least_rows):
    found = results(operator(docs.coalesce(1)))
    assert len(found) >= least_rows
    assert results(operator(with_own_names(docs).coalesce(1))) == found
    assert results(operator(with_own_names(docs).limit(0))) == []


def test_long_texts_are_compared_whole(docs):
    assert {r["doc_id"]: r["keep_id"] for r in exact_copies(docs).where("doc_id < 5").collect()} == {1: 1, 2: 2, 3: 3, 4: 3}
    assert {r["doc_id"]: r["component_id"] for r in near_copies(docs).where("doc_id < 5").collect()} == {1: 1, 2: 1, 3: 3, 4: 3}
    shared = {r["doc_id"]: (r["source_id"], r["start"], r["end"]) for r in shared_passages(docs.coalesce(1)).collect()}
    assert shared == {2: (1, 0, 60_000), 4: (3, 0, 80)}


def test_other_tables(spark):
    # Made-up turns, captures and vectors.
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "assistant", None), (None, None, None, None), (2, 0, "user", "Hi.")],
                                  "conv_id long, turn long, role string, text string").coalesce(1)
    more = with_own_names(turns)
    assert results(prefix_trees(more)) == results(prefix_trees(turns))
    assert results(audits(more)) == results(audits(turns))
    assert results(repaired(more, audits(more))) == results(repaired(turns, audits(turns)))

    captures = spark.createDataFrame([(1, "http://a.org/x", "2024-02-01"), (2, None, None), (None, "http://b.org", "2024-02-01")],
                                     "page_id long, url string, fetched_on string")
    entries = spark.createDataFrame([("bad", "a.org", "2024-01-01", "add"), (None, None, None, None)],
                                    "list string, pattern string, day string, change string").withColumn("day", F.to_date("day"))
    found = results(filtered(captures, entries))
    assert len(found) == 3 and results(filtered(with_own_names(captures), with_own_names(entries))) == found

    vectors = spark.createDataFrame([(1, [1.0, 0.0], "x"), (2, [1.0, 0.001], "x"), (3, None, "x"), (None, [0.0, 1.0], None)],
                                    "vec_id long, embedding array<double>, label string")
    assert results(near_vectors(with_own_names(vectors))) == results(near_vectors(vectors))
