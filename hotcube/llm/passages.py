"""Passages that documents share, word for word or with small changes.

Hashes of five words in a row are the seeds; of any ten the smallest is kept,
so any 14 equal words share one.  The first document that holds a seed stands for
all that do, which gives each document few partners even where very many share
a passage.  Since the parts of a passage may first occur in different documents,
stretches as long as the shortest passage link to their first holder too; only
those are hashed whose every seed occurs elsewhere.

The seeds that two partners share are chained: a Fenwick tree over places in the
one text finds, for each seed, the best chain before it, counting seeds against the
words skipped.  Each chain is widened over equal words and single changes for as
long as these pay, and then aligned word by word, which tells how similar both
sides are.  A chain that is not similar enough is split at its widest gap, and each
part is judged again, so other text between two passages costs neither of them.
Only seeds and pairs of partners are joined one by one; a text moves once for each
partner.

A passage repeated within one document is not looked for.  Edge cases: null and
short texts have no passages.  Repeated rows are documents of their own, and so
share all of their text.  Very long texts are compared whole.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.llm.decontamination import words
from hotcube.llm.scratch import stored

SEED_WORDS = 5
WINDOW = 10
LEAST_WORDS = 50
LEAST_SIMILARITY = 0.8
#: Seeds that partners must share.
LEAST_SEEDS = 2
#: What a skipped word costs, if a shared seed counts 1.
GAP_COST = 0.01
#: Words looked at beyond the end of a passage to see whether it goes on, and words that may be missing there.
AHEAD, SHIFTS = 40, 2
_SHIFTED = np.r_[0:SHIFTS + 1, 1:SHIFTS + 1][:, None]
PASSAGES = "array<struct<start int, end int, source_start int, source_end int, similarity double>>"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _chosen(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five words in a row, and the place of the smallest of any ten."""
    n = len(found) - SEED_WORDS + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, rolled = found.astype(np.uint64), np.zeros(n, np.uint64)
    for k in range(SEED_WORDS):
        rolled = (rolled ^ hashes[k:k + n]) * _FACTOR
        rolled ^= rolled >> np.uint64(31)
    least = np.lib.stride_tricks.sliding_window_view(rolled, min(WINDOW, n)).argmin(axis=1)
    return rolled.view(np.int64), least + np.arange(len(least))


def seeds(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seeds of a text given as 16-bit hashes of its words, and the word each starts at."""
    rolled, chosen = _chosen(found)
    places = np.unique(chosen)
    return rolled[places], places


def stretches(found: np.ndarray, common: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the stretches of ``size`` words in which every seed is a common one."""
    if len(found) < size:
        return np.zeros(0, np.int64)
    rolled, chosen = _chosen(found)
    tens = size - SEED_WORDS - WINDOW + 2  # those inside a stretch, which other text around it does not change
    rare = np.r_[0, np.cumsum(~np.isin(rolled[chosen], common))]
    starts = np.flatnonzero(rare[tens:] == rare[:-tens])
    hashed = np.zeros(len(starts), np.uint64)
    for k in (*range(0, size - SEED_WORDS, SEED_WORDS), size - SEED_WORDS):
        hashed = (hashed ^ rolled[starts + k].view(np.uint64)) * _FACTOR
        hashed ^= hashed >> np.uint64(31)
    return np.unique(hashed.view(np.int64))


def _hashed_words(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: np.fromiter(
        (xxhash.xxh3_64_intdigest(word) & 0xFFFF for word in words(text)), "<u2").tobytes())


def _seeds(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: np.unique(seeds(np.frombuffer(text, "<u2"))[0]))


def _stretches(size: int):
    @F.pandas_udf("array<long>")
    def found(texts: pd.Series, common: pd.Series) -> pd.Series:
        return pd.Series([stretches(np.frombuffer(t, "<u2"), c, size) for t, c in zip(texts, common)], dtype=object)

    return found


def _partners(sources: pd.Series) -> pd.Series:
    """Those that are named often enough."""
    counted = (np.unique(s, return_counts=True) for s in sources)
    return pd.Series([found[times >= LEAST_SEEDS] for found, times in counted], dtype=object)


def _first_holders(placed: DataFrame, key: str) -> DataFrame:
    """The first row that holds a key, for each key that several rows hold."""
    return placed.groupBy(key).agg(F.min("row").alias("source"), F.max("row").alias("other")).where(
        "source < other").select(key, "source")


def chains(here: list[int], there: list[int]) -> Iterator[list[tuple[int, int]]]:
    """Chains of matches that lie in the same order in both texts, best first.

    ``here`` is in order.  Gives the matches of each chain in order, as words in
    both texts.  No match is in two chains.
    """
    ranks = sorted(set(there))
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ranks) + 1)
    score, before, waiting = [0.0] * len(here), [-1] * len(here), []
    for k, (i, j) in enumerate(zip(here, there)):
        while waiting and here[waiting[0]] < i:  # matches at the same word do not follow each other
            for m in waiting:
                at, value = bisect_left(ranks, there[m]) + 1, (score[m] + GAP_COST * (here[m] + there[m]), m)
                while at < len(tree):
                    tree[at] = max(tree[at], value)
                    at += at & -at
            waiting = []
        at, best = bisect_left(ranks, j), (0.0, -1)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (i + j)
        score[k], before[k] = (1 + gain, best[1]) if best[1] >= 0 and gain > 0 else (1.0, -1)
        waiting.append(k)
    used = set()
    for last in sorted(range(len(here)), key=score.__getitem__, reverse=True):
        if last in used:
            continue
        k, chain = last, [last]
        used.add(k)
        while before[k] >= 0 and before[k] not in used:
            k = before[k]
            chain.append(k)
            used.add(k)
        if len(chain) >= LEAST_SEEDS:
            yield [(here[k], there[k]) for k in reversed(chain)]


def edit_distance(a: np.ndarray, b: np.ndarray) -> int:
    """Words to insert, delete or replace; a column of the table is two long integers (Myers' bit vectors)."""
    if not len(a) or not len(b):
        return max(len(a), len(b))
    where: dict[int, int] = {}
    for k, word in enumerate(a.tolist()):
        where[word] = where.get(word, 0) | 1 << k
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    for word in b.tolist():
        match = where.get(word, 0)
        level = (((match & up) + up) ^ up) | match | down
        more, less = down | ~(level | up) & full, up & level
        distance += bool(more & top) - bool(less & top)
        more, less = (more << 1 | 1) & full, less << 1 & full
        up, down = less | ~(level | down | more) & full | (less & 0), more & (level | down)
    return distance


def reach(a: np.ndarray, b: np.ndarray, least_similarity: float = LEAST_SIMILARITY) -> tuple[int, int]:
    """How many words two texts go on alike from their start, in each of them.

    A word that differs, is missing or was added must be made up for by half as
    many equal ones as would keep the stretch at ``least_similarity``, since
    changes may lie close together at the end of a passage that is similar as a whole.
    """
    cost = least_similarity / max(1 - least_similarity, 1e-9) / 2
    i = j = 0
    while True:
        x, y = a[i:i + AHEAD + SHIFTS], b[j:j + AHEAD + SHIFTS]
        n = min(len(x), len(y), AHEAD)
        if not n:
            return i, j
        same = np.zeros((2 * SHIFTS + 1, n), bool)
        for k in range(SHIFTS + 1):
            same[k, :len(y) - k] = x[:min(n, max(len(y) - k, 0))] == y[k:k + n]
            if k:
                same[SHIFTS + k, :len(x) - k] = y[:min(n, max(len(x) - k, 0))] == x[k:k + n]
        gains = np.cumsum(np.where(same, 1.0, -cost), axis=1) - cost * _SHIFTED
        way, last = divmod(int(gains.argmax()), n)
        if gains[way, last] <= 0:
            return i, j
        i += last + 1 + max(way - SHIFTS, 0)
        j += last + 1 + (way if way <= SHIFTS else 0)


def align(a: np.ndarray, b: np.ndarray, core_a: tuple[int, int], core_b: tuple[int, int],
          least_similarity: float = LEAST_SIMILARITY) -> tuple[int, int, int, int, float]:
    """Widen the chained cores of two texts as far as these are alike, and compare them."""
    (a0, a1), (b0, b1) = core_a, core_b
    before, after = reach(a[:a0][::-1], b[:b0][::-1], least_similarity), reach(a[a1:], b[b1:], least_similarity)
    a0, b0, a1, b1 = a0 - before[0], b0 - before[1], a1 + after[0], b1 + after[1]
    x, y = a[a0:a1], b[b0:b1]
    n = min(len(x), len(y))
    differ = np.flatnonzero(x[:n] != y[:n])
    same = int(differ[0]) if len(differ) else n  # equal words at the start cost nothing
    distance = edit_distance(x[same:], y[same:])
    return a0, a1, b0, b1, 1 - distance / max(len(x), len(y))


def passages(a: np.ndarray, b: np.ndarray, least_words: int = LEAST_WORDS,
             least_similarity: float = LEAST_SIMILARITY) -> Iterator[tuple[int, int, int, int, float]]:
    """Start and end in both texts, and similarity, of each passage that chained seeds lead to."""
    (ours, here), (theirs, there) = seeds(a), seeds(b)
    known, first = np.unique(theirs, return_index=True)
    at = np.minimum(np.searchsorted(known, ours), len(known) - 1)
    same = known[at] == ours
    parts = list(chains(here[same].tolist(), there[first[at[same]]].tolist()))[::-1]
    found: list[tuple[int, int, int, int]] = []
    while parts:
        part = parts.pop()
        (i0, j0), (i1, j1) = part[0], part[-1]
        if any(a0 <= i0 and i1 < a1 and b0 <= j0 and j1 < b1 for a0, a1, b0, b1 in found):
            continue  # a passage found before reaches over this chain
        *place, alike = align(a, b, (i0, i1 + SEED_WORDS), (j0, j1 + SEED_WORDS), least_similarity)
        if place[1] - place[0] < least_words:
            continue
        if alike >= least_similarity:
            found.append(tuple(place))
            yield *place, alike
        elif len(part) > 1:
            gaps = [max(i - h, j - t) for (h, t), (i, j) in pairwise(part)]
            cut = gaps.index(max(gaps)) + 1
            parts += part[:cut], part[cut:]


def _passages(least_words: int, least_similarity: float):
    names = ("start", "end", "source_start", "source_end", "similarity")

    @F.pandas_udf(PASSAGES)
    def found(texts: pd.Series, sources: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, p)) for p in passages(np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2"),
                                                                 least_words, least_similarity)]
                          for a, b in zip(texts, sources)], dtype=object)

    return found


def shared_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS,
                    least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """One row per passage that a document shares with an earlier one.

    Returns ``doc_id, start, end, source_id, source_start, source_end,
    similarity``; places are counted in words, ends are exclusive.  To remove
    repeats, cut ``start`` to ``end`` from ``doc_id``.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                              F.pandas_udf(_hashed_words, "binary")(F.col(text).cast("binary")).alias("words")), "words")
    placed = rows.select("row", F.explode(F.pandas_udf(_seeds, "array<long>")("words")).alias("seed"))
    common = stored(_first_holders(placed, "seed"), "common-seeds")
    held = stored(placed.join(common.hint("merge"), "seed").groupBy("row").agg(
        F.collect_list("seed").alias("seeds"), F.collect_list("source").alias("sources")), "held-seeds")
    size = max(least_words, SEED_WORDS + WINDOW - 1)
    long = stored(held.where(F.size("seeds") >= LEAST_SEEDS).select("row", "seeds").join(rows, "row").select(
        "row", F.explode(_stretches(size)("words", "seeds")).alias("stretch")), "stretches")
    by_seeds = held.select("row", F.explode(F.pandas_udf(_partners, "array<long>")("sources")).alias("source"))
    by_stretches = long.join(_first_holders(long, "stretch").hint("merge"), "stretch").select("row", "source")
    pairs = stored(by_seeds.unionByName(by_stretches).where("row != source").distinct(), "partners")
    sources = rows.select(F.col("row").alias("source"), F.col("doc_id").alias("source_id"), F.col("words").alias("source_words"))
    found = pairs.join(rows, "row").join(sources.hint("merge"), "source").select(
        "doc_id", "source_id", F.explode(_passages(least_words, least_similarity)("words", "source_words")).alias("p"))
    return found.select("doc_id", "p.start", "p.end", "source_id", "p.source_start", "p.source_end", "p.similarity")
