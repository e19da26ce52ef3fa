"""The text operators applied to a folder of tables, one function per query.

Each takes a session and the folder and returns one row per document (or piece,
or conversation) with digests of what the operator produced.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.decontamination import benchmark_hits, hit_words
from hotcube.llm.exact import exact_copies
from hotcube.llm.language import detected_language, fit_language_models
from hotcube.llm.packing import pack
from hotcube.llm.passages import shared_passages
from hotcube.llm.private import KINDS, personal_data
from hotcube.llm.simhash import near_copies
from hotcube.llm.vectors import near_vectors


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no language model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, by models fitted on the labelled documents that are not held out."""
    docs = read(spark, sf_dir, "documents")
    models = fit_language_models(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       detected_language(F.col("text"), models).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def document_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which of them stays."""
    return exact_copies(read(spark, sf_dir, "documents"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = near_copies(read(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plain and disguised personal data in every document: counts, a digest of the plain spans, and all spans."""
    found = read(spark, sf_dir, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    return found.select("doc_id", *(f"found.n_{kind}" for kind in KINDS),
                        F.sha2("found.plain", 256).alias("base_sha256"), "found.spans",
                        *(f"found.hidden_{kind}" for kind in KINDS))


def document_benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = benchmark_hits(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return found.select(
        "doc.doc_id", "found.n_words", hit_words(F.col("found")).alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256")).withColumn("contaminated", F.col("n_hit") > 0)


def word_tokenizer() -> str:
    """The tokenizer file that documents are packed with, in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 4096 tokens."""
    return pack(read(spark, sf_dir, "documents"), word_tokenizer(), end_id=2).pieces


def document_shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one, also with small changes."""
    return shared_passages(read(spark, sf_dir, "documents"))


def byte_ranks() -> str:
    """The rank file that tokens are counted with, in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and the group of near copies of every embedding, among those with its label."""
    return near_vectors(read(spark, sf_dir, "embeddings"))
