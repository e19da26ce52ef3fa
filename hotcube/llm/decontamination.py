"""Benchmark passages inside documents, by Wu-Manber search over words.

Every run of 10 words of a benchmark item is a pattern; a shorter item is one
pattern.  Patterns of one length share a table: for each pair of neighbouring
words it says how far the search may jump, since no pattern can end sooner.
Where the jump is zero, the pair picks a bucket of patterns with that ending,
and a direct comparison confirms the occurrence.

Documents stay where they are; only patterns are sent to the executors.  A large
benchmark is sent in blocks of bounded size.  What one block finds is written
before the next one is sent, so only one block is in memory at a time.

Edge cases: null texts have no words.  Items with the same text are all found.
Repeated rows are searched alike; rows of one item id count as one item.  Items
without an id are found like others, but have no place in the list of ids.  Very
long texts are searched whole, in time that grows with their length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from math import ceil

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.llm.scratch import stored

WINDOW_WORDS = 10
#: Benchmark text, in bytes, that is sent to the executors at a time.
BLOCK_BYTES = 4 << 20
FOUND = "n_words long, starts array<int>, ends array<int>, items array<string>"
#: Upper-case letters become lower-case, all other ASCII characters but digits become blanks.
_WORDS = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
               for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and all characters outside ASCII, with A-Z in lower case."""
    return (text or b"").translate(_WORDS).split()


class _Patterns:
    """Wu-Manber tables for patterns of one length, in words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.furthest = length - self.block + 1
        self.jump: dict[tuple, int] = {}
        self.endings: dict[tuple, dict[tuple, set[str | None]]] = defaultdict(dict)

    def add(self, pattern: tuple, item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            part = pattern[end - self.block:end]
            self.jump[part] = min(self.jump.get(part, self.furthest), self.length - end)
        self.endings[pattern[-self.block:]].setdefault(pattern, set()).add(item)

    def search(self, text: list[bytes]) -> Iterator[tuple[int, set[str | None]]]:
        """Where each occurrence starts, and the items it belongs to."""
        at, size, jump, furthest = self.length, len(text), self.jump.get, self.furthest
        while at <= size:
            ending = tuple(text[at - self.block:at])
            step = jump(ending, furthest)
            if step:
                at += step
                continue
            items = self.endings[ending].get(tuple(text[at - self.length:at]))
            if items:
                yield at - self.length, items
            at += 1


def pattern_tables(items: list[tuple[str | None, bytes | None]], window_words: int = WINDOW_WORDS) -> list[_Patterns]:
    tables: dict[int, _Patterns] = {}
    for item, text in items:
        found = words(text)
        length = min(window_words, len(found))
        if length:
            table = tables.setdefault(length, _Patterns(length))
            for at in range(len(found) - length + 1):
                table.add(tuple(found[at:at + length]), item)
    return list(tables.values())


def occurrences(text: bytes | None, tables: list[_Patterns]) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Words of a text, the stretches of them inside occurrences (merged, in order), and the items found."""
    found = words(text)
    spans, items, last = [], set(), None
    for table in tables:
        for start, owners in table.search(found):
            spans.append((start, start + table.length))
            if owners is not last:
                items |= owners
                last = owners
    return len(found), merged(spans), items - {None}


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def benchmark_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> list[DataFrame]:
    """The benchmark in parts of about ``BLOCK_BYTES`` each, by a hash of text and id."""
    rows = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).cast("binary").alias("text")).where(
        "text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, ceil(size / BLOCK_BYTES))
    return [rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k) for k in range(n)]


def _search(sent: Broadcast):
    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = (occurrences(text, sent.value) for text in texts)
            yield pd.DataFrame([(n, [s for s, _ in spans], [e for _, e in spans], sorted(items)) for n, spans, items in found],
                               columns=["n_words", "starts", "ends", "items"])

    return search


def _joined(parts: pd.Series) -> pd.DataFrame:
    """What several blocks found in one text."""
    rows = []
    for found in parts:
        spans = merged([(int(s), int(e)) for f in found for s, e in zip(f["starts"], f["ends"])])
        rows.append((max(f["n_words"] for f in found), [s for s, _ in spans], [e for _, e in spans],
                     sorted({i for f in found for i in f["items"]})))
    return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every document as ``doc``, a struct of its columns, and what of a benchmark occurs in it as ``found``.

    ``found`` has ``n_words``, the stretches of words inside occurrences as
    ``starts`` and ``ends`` (exclusive), and the ids of the ``items`` found, sorted
    as strings.
    """
    rows, parts = docs.select(F.struct("*").alias("doc")), []
    blocks = benchmark_blocks(benchmark, item_id, item_text)
    if len(blocks) > 1:
        rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "searched")
    for block in blocks:
        tables = pattern_tables([(r["item"], bytes(r["text"])) for r in block.toLocalIterator()], window_words)
        sent = docs.sparkSession.sparkContext.broadcast(tables)
        found = _search(sent)(F.col("doc")[text].cast("binary")).alias("found")
        if len(blocks) == 1:
            return rows.select("doc", found)
        hits = rows.select("row", found)  # the first block also tells the number of words of every text
        parts.append(stored(hits.where(F.size("found.starts") > 0) if parts else hits, "hits"))
        sent.destroy()
    together = reduce(DataFrame.unionByName, parts).groupBy("row").agg(F.collect_list("found").alias("parts"))
    return rows.join(together, "row").select("doc", F.pandas_udf(_joined, FOUND)("parts").alias("found"))


def hit_words(found: Column) -> Column:
    """How many words lie inside occurrences."""
    return F.aggregate(F.zip_with(found["starts"], found["ends"], lambda s, e: (e - s).cast("long")),
                       F.lit(0).cast("long"), lambda total, n: total + n)
