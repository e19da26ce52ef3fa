"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, decides on all of
them, and passes on the ones that stay with their columns unchanged.  The last
stage returns the packed pieces.  Stage results are written as Parquet, so a
later stage never repeats an earlier one.

An empty table passes through all stages.  Rows that share a ``doc_id`` are
documents of their own: of a repeated row one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.decontamination import benchmark_hits
from hotcube.llm.exact import exact_copies
from hotcube.llm.language import detected_language, fit_language_models
from hotcube.llm.packing import pack
from hotcube.llm.queries import held_out, read, word_tokenizer
from hotcube.llm.scratch import stored
from hotcube.llm.simhash import near_copies


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document as a whole, with a number that also tells repeated rows apart."""
    return stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")


def _texts(rows: DataFrame) -> DataFrame:
    """Texts under ids that are in the order of ``doc_id`` and differ between rows."""
    return rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), F.col("doc.text").alias("text"))


def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    return rows.join(gone.select("doc_id.row"), "row", "left_anti").select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages the labelled ones teach."""
    models = fit_language_models(docs.where(~held_out(F.col("doc_id"))))
    return docs.where(~detected_language(F.col("text"), models)["rejected"])


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    rows = _numbered(docs)
    return _without(rows, exact_copies(_texts(rows)).where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    rows = _numbered(docs)
    found = near_copies(_texts(rows), shingle_words=3, max_distance=3)
    return _without(rows, found.where("doc_id != component_id"))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return benchmark_hits(docs, read(spark, sf_dir, "benchmark")).where(F.size("found.starts") == 0).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack(docs, word_tokenizer(), end_id=2).pieces


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
