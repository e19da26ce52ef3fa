"""Exact duplicates by naming blocks of text with integers.

Each text, without its white space, is cut into blocks of a fixed size.  The
different blocks are sorted and numbered, so equal numbers mean equal blocks.
Then neighbouring numbers are paired, the different pairs are numbered in the
same way, and so on until one number is left per document.  Two documents are
equal exactly when they have the same count of blocks and the same last number:
the identity rests on comparing contents, not on a hash.

Only built-in DataFrame functions are used.  A block's text crosses the network
once, after each task has dropped its own repeats.  From there on, rows carry a
128-bit key of the block.  The keys are checked for collisions against the
different blocks themselves; if two blocks ever share one, all are keyed anew.

Edge cases: null and blank texts are equal to each other.  Repeated rows are
copies, of which one stays.  A null id sorts before all others.  Very long texts are
many blocks, which are named in separate rows.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.llm.lookup import with_group
from hotcube.llm.scratch import stored

BLOCK_CHARS = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _blocks(text: Column, block_chars: int) -> Column:
    """The text in blocks, the last one shorter; an empty text is one empty block."""
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(cut)


def _numbered(different: DataFrame, *order: str) -> DataFrame:
    """Give each row its own integer ``name``, in sorted order within each task."""
    return different.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _key(block: Column, seed: int) -> Column:
    """A 128-bit key of a block, stated as two integers."""
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("k1"), F.xxhash64(F.lit(2 * seed + 1), block).alias("k2"))


def _rows_and_names(docs: DataFrame, doc_id: str, text: str, block_chars: int) -> tuple[DataFrame, DataFrame]:
    """One row per document with the keys of its blocks, and the name behind each key."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.char_length(F.coalesce(F.col(text), F.lit(""))).alias("chars"),
                        without_white_space(F.col(text)).alias("body"))
    for seed in count():
        rows = stored(texts.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "chars", F.sha2("body", 256).alias("text_sha256"),
            F.transform(_blocks(F.col("body"), block_chars), lambda b: _key(b, seed)).alias("keys")), "document-blocks")
        different = texts.select(F.explode(_blocks(F.col("body"), block_chars)).alias("block")).distinct()
        names = stored(_numbered(different, "block").select(_key(F.col("block"), seed).alias("k"), "name")
                       .select("k.*", "name"), "block-names")
        if names.groupBy("k1", "k2").count().where("count > 1").isEmpty():
            return rows, names
    raise AssertionError("unreachable")


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: its group of equal texts and whether it is the one that stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Of equal texts
    the one with the most characters before white space is removed stays, then
    the smallest id.
    """
    rows, names = _rows_and_names(docs, doc_id, text, block_chars)
    leaves = rows.select("row", F.posexplode("keys").alias("at", "k")).select("row", "at", "k.*")
    level = stored(leaves.join(names, ["k1", "k2"]).select("row", "at", "name"), "names")
    blocks = rows.select("row", F.size("keys").alias("blocks"))
    done = level.where("at = 0").join(blocks.where("blocks = 1"), "row").select("row", "name")
    longer = level.join(blocks.where("blocks > 1").select("row"), "row", "left_semi")
    while not longer.isEmpty():
        half = F.floor(F.col("at") / 2)
        pairs = stored(longer.groupBy("row", half.alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")), "pairs")
        names = stored(_numbered(pairs.select("left", "right").distinct(), "left", "right"), "pair-names")
        level = stored(pairs.join(names, ["left", "right"]).select("row", "at", "name"), "names")
        still = level.where("at = 1").select("row")
        done = done.unionByName(level.join(still, "row", "left_anti").select("row", "name"))
        longer = level.join(still, "row", "left_semi")
    return _groups(rows.select("row", "doc_id", "chars", "text_sha256", F.size("keys").alias("blocks")), done)


def _groups(rows: DataFrame, identities: DataFrame) -> DataFrame:
    named = stored(rows.join(identities, "row"), "identities")
    first = F.min(F.struct((-F.col("chars")).alias("fewer"), "doc_id", "row")).alias("first")
    named = named.withColumn("text", F.struct("blocks", "name"))
    groups = stored(named.groupBy("text").agg(F.count("*").alias("group_size"), first), "groups")
    return with_group(named, groups, "text", "group_size", "row").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
