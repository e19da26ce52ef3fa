"""Near-duplicate embeddings by an inverted multi-index.

Vectors are scaled to length one, rotated at random and cut in two halves.  Each
half has a codebook of its own, so two small codebooks make a large product grid,
and every vector lies in one of its cells.  A vector's partners lie in its own
cell or nearby: the cells are visited from the nearest on, until the chance that
a partner lies in none of them is below the share of links one may lose.  That
chance follows from the distance to each cell, since the random rotation spreads
the difference of any two vectors evenly over all directions.  All vectors that
meet in a cell are then compared in double precision.

Equal vectors are merged first.  Of two cells only the one with the smaller
number is searched from the other, so every pair is compared once.  Cells with
very many vectors are cut into blocks, which are compared two by two in separate
tasks and report sums and a spanning forest of links, never all pairs.

The codebooks are fitted on ``SAMPLE`` vectors; all vectors are indexed.

Edge cases: only vectors with the same label and length are compared.  A vector
without a label, without components, with only zeros, or with a null, infinite or
undefined component is linked with nothing.  Repeated rows and rows without an id
are vectors of their own.  An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.llm.components import connected
from hotcube.llm.lookup import with_group
from hotcube.llm.scratch import stored

SIMILARITY = 0.98
#: Share of links that must be found.
RECALL = 0.999
#: Vectors that the codebooks are fitted on, and the passes over them.
SAMPLE = 20_000
PASSES = 10
#: Vectors per cell, on average over all labels, that decide how many codewords there are, and the most codewords of a half.
PER_CELL = 256
MOST_CODEWORDS = 1024
#: Vectors of a cell that are compared with as many others in one step.
BLOCK = 1024


def usable(vector: Column) -> Column:
    """True for vectors that have a direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def units(vectors: pd.Series, width: int) -> np.ndarray:
    """The directions of vectors, filled up with zeros to the same width."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


@cache
def rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(1).normal(size=(width, width)))[0]


def halves(vectors: pd.Series, width: int) -> tuple[np.ndarray, np.ndarray]:
    turned = units(vectors, width) @ rotation(width)
    return turned[:, :width // 2], turned[:, width // 2:]


def _apart(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances."""
    return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ words.T + (words ** 2).sum(1), 0)


def codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Codewords by k-means; a word that no point is nearest to becomes the point that is farthest from all."""
    words = points[np.random.default_rng(2).permutation(len(points))[:size]].copy()
    for _ in range(PASSES):
        apart = _apart(points, words)
        nearest, far = apart.argmin(axis=1), apart.min(axis=1)
        for k in range(len(words)):
            members = points[nearest == k]
            if len(members):
                words[k] = members.mean(axis=0)
            else:
                words[k], far[far.argmax()] = points[far.argmax()], 0
    return words


def fit(vectors: DataFrame, width: int, codewords: int) -> list[np.ndarray]:
    """A codebook for each half, fitted in two tasks on a bounded sample."""

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        half = int(rows["half"].iloc[0])
        words = codebook(halves(rows["vector"], width)[half], codewords)
        return pd.DataFrame({"half": half, "word": list(words)})

    sample = vectors.orderBy(F.xxhash64("vector"), "node").limit(SAMPLE)
    both = sample.select(F.explode(F.array(F.lit(0), F.lit(1))).alias("half"), "vector")
    found = both.groupBy("half").applyInPandas(fitted, "half int, word array<double>").toPandas()
    return [np.array(found["word"][found["half"] == k].tolist()).reshape(-1, w)
            for k, w in ((0, width // 2), (1, width - width // 2))]


def gaps(points: np.ndarray, words: np.ndarray, spread: float) -> tuple[np.ndarray, np.ndarray]:
    """Each point's codeword, and how far the point is from the region of every other one, in units of ``spread``."""
    apart = _apart(points, words)
    own = apart.argmin(axis=1)
    between = np.sqrt(_apart(words, words))[own]
    ahead = apart - apart.min(axis=1, keepdims=True)
    return own, ahead / np.where(between > 0, 2 * between * spread, np.inf)


def nearest_cells(first: np.ndarray, second: np.ndarray, missed: float) -> Iterator[int]:
    """Cells of the product grid from the nearest on, until the rest hold less than ``missed`` of possible partners.

    A multi-sequence traversal: the gaps of both halves are sorted, and a heap
    gives their sums in order.  A partner is beyond a gap of ``g`` spreads with a
    chance below ``exp(-g² / 2)``; over all cells these bounds have a simple sum.
    """
    rows, columns = first.argsort(kind="stable"), second.argsort(kind="stable")
    a, b = (first[rows] ** 2 / 2).tolist(), (second[columns] ** 2 / 2).tolist()
    left = sum(math.exp(-x) for x in a) * sum(math.exp(-x) for x in b)
    heap = [(a[0] + b[0], 0, 0)]
    while heap and left > missed:
        sum_, i, j = heappop(heap)
        left -= math.exp(-sum_)
        yield int(rows[i]) * len(b) + int(columns[j])
        if j + 1 < len(b):
            heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if not j and i + 1 < len(a):
            heappush(heap, (a[i + 1] + b[0], i + 1, 0))


def _located(different: DataFrame, width: int, codewords: int, similarity: float, recall: float) -> DataFrame:
    """Add each vector's own cell, and the cells with a greater number where it may have partners."""
    books = different.sparkSession.sparkContext.broadcast(fit(different, width, codewords))
    spread = math.sqrt(max(2 - 2 * similarity, 1e-12) / width)

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            (one, first), (two, second) = (gaps(p, words, spread)
                                           for p, words in zip(halves(batch["vector"], width), books.value))
            cell = one * len(books.value[1]) + two
            cells = [[c for c in nearest_cells(x, y, 1 - recall) if c > own] for x, y, own in zip(first, second, cell)]
            yield batch.assign(cell=cell, cells=cells)

    schema = different.schema.simpleString().removeprefix("struct<").removesuffix(">")
    return different.mapInPandas(locate, f"{schema},cell:long,cells:array<long>")


def _forest(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect the same members as all links of a symmetric matrix do."""
    left = near.any(axis=1)
    while left.any():
        queue = [int(left.argmax())]
        left[queue[0]] = False
        while queue:
            one = queue.pop()
            new = np.flatnonzero(near[one] & left)
            left[new] = False
            queue.extend(new.tolist())
            yield from ((one, other) for other in new.tolist())


def _compare(width: int, similarity: float):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Compare the vectors of two blocks of a cell (or of one with itself): links per vector, and a forest of them."""
        unit = units(rows["vector"], width)
        near = unit @ unit.T >= similarity
        home, block, node = (rows[c].to_numpy() for c in ("home", "block", "node"))
        near &= home[:, None] | home
        if rows["low"].iloc[0] != rows["high"].iloc[0]:
            near &= block[:, None] != block
        np.fill_diagonal(near, False)
        linked = np.flatnonzero(near.any(axis=1))
        near, node, copies = near[np.ix_(linked, linked)], node[linked], rows["copies"].to_numpy()[linked]
        pairs = np.array(list(_forest(near)), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": np.r_[node, node[pairs[:, 0]]], "b": np.r_[node, node[pairs[:, 1]]],
                             "links": np.r_[(near * copies).sum(axis=1), np.zeros(len(pairs), np.int64)]})

    return links


def _blocks(located: DataFrame, block: int) -> DataFrame:
    """One row for each vector and each pair of blocks that it takes part in."""
    kind, cell = ["label", "size"], ["label", "size", "cell"]
    there = F.explode(F.concat(F.array("cell"), "cells")).alias("cell")
    full = stored(located.select(*kind, there).groupBy(*cell).agg(F.count("*").alias("n")).where(F.col("n") > block),
                  "full_cells")
    visits = located.withColumnRenamed("cell", "own").select(
        *kind, "own", "node", "copies", "vector", F.explode(F.concat(F.array("own"), "cells")).alias("cell"))
    few = full.count() <= 100_000
    blocks = F.coalesce(F.ceil(F.col("n") / block), F.lit(1)).cast("int")
    return visits.join(F.broadcast(full) if few else full, cell, "left").withColumns(
        {"home": F.col("own") == F.col("cell"), "block": F.pmod(F.xxhash64("node"), blocks).cast("int"),
         "other": F.explode(F.sequence(F.lit(0), blocks - 1))}).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("own", "n", "other")


def near_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 similarity: float = SIMILARITY, recall: float = RECALL, codewords: int | None = None,
                 block: int = BLOCK) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors with the same label are linked if their cosine is at least
    ``similarity``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id that can be reached over links, and of
    each component the vector with that id is kept.
    """
    found = F.when(F.col(label).isNotNull() & usable(F.col(vector)), F.struct(
        F.xxhash64(F.lit(1), label, vector).alias("a"), F.xxhash64(F.lit(2), label, vector).alias("b")))
    rows = rows.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
                       found.alias("digest"))
    merged = rows.where("digest is not null").groupBy("digest").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"),
        F.min("vec_id").alias("least_id"))
    different = stored(merged.withColumns({"node": F.monotonically_increasing_id(), "size": F.size("vector")}), "vectors")
    n, width = different.agg(F.count("*"), F.max("size")).first()
    width = max(2, width or 0)
    words = codewords or min(MOST_CODEWORDS, max(2, round(math.sqrt(n / PER_CELL))))
    vectors = different.select("node", "label", "size", "copies", "vector")
    located = stored(_located(vectors, width, words, similarity, recall), "cells") if n else vectors.withColumns(
        {"cell": F.lit(0), "cells": F.array().cast("array<long>")})
    pairs = stored(_blocks(located, block).groupBy("label", "size", "cell", "low", "high").applyInPandas(
        _compare(width, similarity), "a long, b long, links long"), "links")
    links = pairs.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected(pairs.select("a", "b"))
    members = different.select("node", "digest", "copies", "least_id").join(links, "node", "left").join(
        roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = stored(members.join(least, "root").select(
        "digest", "copies", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "groups")
    return with_group(rows.select("vec_id", "digest"), groups, "digest", "copies", "vec_id").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
