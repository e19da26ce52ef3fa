"""Near-duplicate documents by SimHash fingerprints of word shingles.

Two fingerprints that differ in at most 3 bits share at least 5 of their 8
bytes in place.  So every fingerprint is filed under each choice of 5 byte
positions with the bytes found there: being filed together is what a tally of
5 shared positional bytes says, without listing the pairs that share fewer.
Each file is searched for links, which are checked by their bit distance.

Equal fingerprints are merged first.  A file holds at most 2^24 fingerprints,
whatever the input, since 3 bytes are left free.  Each file reports a spanning
forest of its links instead of all pairs, so large groups of near copies give
as many links as they have members.

Edge cases: null and blank texts have fingerprint zero and are linked like any
other.  Texts with fewer words than a shingle are one shingle.  Repeated rows
are copies.  Very long texts are read whole, their shingles a part at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.llm.components import connected
from hotcube.llm.scratch import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Shingle hashes that are counted at a time.
CHUNK = 1 << 18


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text; a bit is set if it is set in over half of the shingle hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, total, CHUNK):
        n = min(CHUNK, total - at)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), SEED) for _ in range(n)), np.uint64, n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column, as signed integers with the same bits."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch], np.uint64).view(np.int64))

    return hashed(text.cast("binary"))


def _masks(max_distance: int) -> list[int]:
    """The choices of byte positions of which any two linked fingerprints share one."""
    chosen = [sum(0xFF << 8 * k for k in kept) for kept in combinations(range(8), 8 - max_distance)]
    return list(map(int, np.array(chosen, np.uint64).view(np.int64)))


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _forest(members: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the same members as all links of at most ``max_distance`` bits do."""
    left = members
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = _apart(left, one) <= max_distance
            if near.any():
                found, left = left[near], left[~near]
                queue.extend(found)
                yield np.full(len(found), one), found


def _links(max_distance: int):
    """Read files sorted by mask and bytes, and give the links within each."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])
            sizes = np.diff(np.r_[starts, rows.shape[1]])
            two = starts[sizes == 2]
            near = two[_apart(rows[2, two], rows[2, two + 1]) <= max_distance]
            pairs = [(rows[2, near], rows[2, near + 1])]
            for at, n in zip(starts[sizes > 2], sizes[sizes > 2]):
                pairs.extend(_forest(rows[2, at:at + n], max_distance))
            a, b = (np.concatenate(x) for x in zip(*pairs))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            held = np.hstack([held, np.vstack([c.to_numpy(zero_copy_only=False) for c in batch.columns])])
            other = np.flatnonzero((held[:2] != held[:2, -1:]).any(axis=0))
            if len(other):  # the last file may go on in the next batch
                yield linked(held[:, :other[-1] + 1])
                held = held[:, other[-1] + 1:]
        if held.shape[1]:
            yield linked(held)

    return search


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (an integer) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id that can be reached over links.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle_words)
                              .alias("fingerprint")), "fingerprints")
    different = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "different")
    masks = F.explode(F.array(*map(F.lit, _masks(max_distance)))).alias("mask")
    filed = (different.select(masks, "fingerprint")
             .select("mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("shared"), "fingerprint")
             .repartition("mask", "shared").sortWithinPartitions("mask", "shared"))
    roots = connected(filed.mapInArrow(_links(max_distance), "a long, b long"))
    members = different.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    least = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return rows.join(members.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
