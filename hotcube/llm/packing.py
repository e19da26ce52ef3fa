"""Packing documents into training sequences of a fixed length with little padding.

This is the cutting-stock problem.  A histogram of document lengths, whose size
does not depend on the input, goes to the driver.  There a linear program finds
how often to use which pattern, a pattern being the counts of pieces by length
that fit one sequence.  Patterns are generated as needed: the program's prices
go to a knapsack problem, solved by dynamic programming, whose answer is the
next pattern worth adding.  Whole uses of each pattern are kept, and the few
pieces left over are packed first-fit, longest first.  Documents are then ranked
within their length, and the rank says which use of which pattern takes them.

Documents longer than a sequence are cut at its length.  If whole documents
would leave more padding than asked for (say, if all are slightly longer than
half a sequence), they are cut at half the length, and so on.

Edge cases: a null or empty text is its end mark alone.  Repeated rows are packed
each on their own.  Very long texts are encoded whole.  An empty table gives no
sequences.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotcube.llm.scratch import stored

LENGTH = 4096
#: Steps in which the linear program measures lengths, per sequence.
STEPS = 512
#: Padding, as a share of all tokens, above which documents are cut into shorter pieces.
PADDING = 0.01
#: Documents are never cut into pieces shorter than this part of a sequence to save padding.
SHORTEST_CUT = 16
#: The linear program stops when its answer is proven to be this close to the best.
CLOSE = 2e-3
#: Rows that are ranked in one group.
RANKED_TOGETHER = 50_000
#: Encoded words that a task remembers.
REMEMBERED = 800_000


# -- encoding
class Encoder(dict):
    """Token ids of words, as bytes, by a tokenizer that drops white space and never looks across it.

    Plain words go straight to the tokenizer's model; all others take its whole path.
    """

    _PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([.,;:!?]*)")

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}

    def _model(self, part: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(part)]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = self._PLAIN.fullmatch(text)
        if plain and plain[2]:
            found = self[plain[1].encode()] + self._packed(self._model(plain[2]))
        elif plain:
            found = self._packed(self._model(text.translate(self.as_bytes)))
        else:
            found = self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = found
        return found

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def encode(self, text: bytes | None) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, (text or b"").lower().split()))


@cache
def encoder(path: str) -> Encoder:
    """One encoder for all tasks that a worker runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def tokens(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row, doc_id, doc_tokens, ids``: each document's token ids and end mark, as little-endian integers.

    ``tokenizer`` is a file of the ``tokenizers`` library at the same path on every machine.
    """

    @F.pandas_udf("ids binary, doc_tokens long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = encoder(tokenizer)
        end = np.array([end_id], words.dtype).tobytes()
        for batch in batches:
            ids = [words.encode(t) + end for t in batch]
            yield pd.DataFrame({"ids": ids, "doc_tokens": [len(x) // len(end) for x in ids]})

    found = docs.select(F.col(doc_id).alias("doc_id"), encode(F.col(text).cast("binary")).alias("found"))
    return found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "found.doc_tokens", "found.ids")


# -- patterns
def _best_patterns(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Most valuable fillings of a sequence: the best value, and for each length the best pattern that holds it.

    An unbounded knapsack, solved once for all of them.
    """
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(sizes[0], room + 1):
        fits = sizes.searchsorted(space, "right")
        values = prices[:fits] + best[space - sizes[:fits]]
        k = values.argmax()
        if values[k] > best[space - 1]:
            best[space], last[space] = values[k], k
        else:
            best[space] = best[space - 1]
    patterns, each = np.zeros((len(sizes), len(sizes))), np.arange(len(sizes))
    patterns[each, each], left = 1, room - sizes
    filled = np.maximum.accumulate(np.where(last >= 0, np.arange(room + 1), 0))  # the last space at which the value rose
    while len(each):
        left = filled[left]
        each, left = each[left > 0], left[left > 0]
        patterns[each, last[left]] += 1
        left = left - sizes[last[left]]
    return float(best[room]), patterns


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix times vector on the calling thread: the threads of a linear algebra library can hang once Spark has
    started its gateway from this process."""
    return np.einsum("ij,j->i", a, b)


def _greedy(sizes: np.ndarray, wanted: np.ndarray, room: int) -> Iterator[tuple[np.ndarray, int]]:
    """A pattern of the longest pieces left, used until one length runs out, which is given with it; and so on."""
    left = wanted.copy()
    while left.any():
        pattern, space = np.zeros(len(sizes)), room
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(space // sizes[k], np.ceil(left[k]))
            space -= pattern[k] * sizes[k]
        held = np.flatnonzero(pattern)
        times = left[held] / pattern[held]
        out = int(held[times.argmin()])
        left = np.maximum(left - pattern * times.min(), 0)
        left[out] = 0
        yield pattern, out


def _solve(sizes: np.ndarray, wanted: np.ndarray, room: int) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use them, in fractions, by column generation.

    Starts from greedy patterns and ends when the answer is proven to lie within
    ``CLOSE`` of the best one; the first proof is the sum of all lengths.  Prices
    are smoothed towards those that gave the best proof, which saves rounds.
    """
    m = len(sizes)
    wanted = wanted + np.linspace(1e-6, 2e-6, m)  # no ties, so no step is undone later
    columns, costs, inverse, used = np.eye(m), np.ones(m), np.eye(m), wanted.copy()
    trusted, pivots = sizes / room, count(1)
    bound = (trusted * wanted).sum()

    def enter(new: np.ndarray, cost: float, out: int = -1) -> None:
        nonlocal inverse, used
        change = _times(inverse, new)
        if out < 0:
            able = change > 1e-9
            out = int(np.where(able, used / np.where(able, change, 1), np.inf).argmin())
        columns[:, out], costs[out] = new, cost
        row = inverse[out] / change[out]
        inverse -= np.multiply.outer(change, row)
        inverse[out] = row
        used = _times(inverse, wanted)
        if next(pivots) % 50 == 0 and abs(_times(columns, used) - wanted).max() > 1e-6 * wanted.max():
            # one step of Newton's method against rounding errors
            inverse = 2 * inverse - np.einsum("ij,jk->ik", inverse, np.einsum("ij,jk->ik", columns, inverse))
            used = _times(inverse, wanted)
        used = np.maximum(used, 0)

    for pattern, out in _greedy(sizes, wanted, room):
        enter(pattern, 1.0, out)
    while True:
        prices = _times(inverse.T, costs)
        for share in (0.9, 0.0):
            asked = np.maximum(share * trusted + (1 - share) * prices, 0)
            value, patterns = _best_patterns(asked, sizes, room)
            proof = (asked * wanted).sum() / max(value, 1)
            if proof > bound:
                bound, trusted = proof, asked / max(value, 1)
            if used.sum() and (costs * used).sum() <= bound * (1 + CLOSE):
                return [(columns[:, k], used[k]) for k in range(m) if costs[k] and used[k] > 0]
            gains = _times(patterns, prices) - 1
            if gains.max() > 1e-7:
                break
        entered = False
        while True:  # all patterns found that are worth it, and lengths that are covered more often than wanted
            best = int(gains.argmax())
            if prices.min() < -max(1e-9, gains[best]):
                surplus = np.zeros(m)
                surplus[prices.argmin()] = -1
                enter(surplus, 0.0)
            elif gains[best] > 1e-7:
                enter(patterns[best], 1.0)
            else:
                break
            entered = True
            prices = _times(inverse.T, costs)
            gains = _times(patterns, prices) - 1
        if not entered:
            return [(columns[:, k], used[k]) for k in range(m) if costs[k] and used[k] > 0]


def _leftovers(sizes: np.ndarray, left: np.ndarray, room: int) -> Iterator[np.ndarray]:
    """Fill sequences one by one with the longest piece that fits; as few as the patterns have lengths."""
    left = left.copy()
    while left.any():
        pattern, space = np.zeros(len(sizes), np.int64), room
        for k in np.flatnonzero(left)[::-1]:
            n = min(left[k], space // sizes[k])
            pattern[k], space = n, space - n * sizes[k]
        left -= pattern
        yield pattern


@dataclass
class Plan:
    """For each length class, which ranks go to which sequences."""

    cut: int
    step: int
    first_rank: list[np.ndarray]
    first_sequence: list[np.ndarray]
    per_sequence: list[np.ndarray]
    sequences: int

    def sequence(self, size: np.ndarray, rank: np.ndarray) -> np.ndarray:
        out = np.zeros(len(size), np.int64)
        for k in np.unique(size):
            rows = np.flatnonzero(size == k)
            at = self.first_rank[k].searchsorted(rank[rows], "right") - 1
            out[rows] = self.first_sequence[k][at] + (rank[rows] - self.first_rank[k][at]) // self.per_sequence[k][at]
        return out


def _plan_at(cut: int, wholes: int, rests: dict[int, int], length: int) -> Plan:
    step = max(1, length // STEPS)
    room, wanted = length // step, np.zeros(length // step + 1, np.int64)
    for rest, n in rests.items():
        wanted[cut // step] += n * (rest // cut)
        if rest % cut:
            wanted[-(-(rest % cut) // step)] += n
    wanted[room] += wholes
    sizes = np.flatnonzero(wanted)
    uses: list[tuple[np.ndarray, int]] = []
    if len(sizes):
        uses = [(p.astype(np.int64), int(x)) for p, x in _solve(sizes, wanted[sizes].astype(float), room) if x >= 1]
        left = wanted[sizes] - sum((p * n for p, n in uses), np.zeros(len(sizes), np.int64))
        uses += [(p, 1) for p in _leftovers(sizes, np.maximum(left, 0), room)]
    ranks = {int(s): ([], [], []) for s in sizes}
    taken, sequence = dict.fromkeys(ranks, 0), 0
    for pattern, times in uses:
        for k in np.flatnonzero(pattern):
            size = int(sizes[k])
            for column, value in zip(ranks[size], (taken[size], sequence, int(pattern[k]))):
                column.append(value)
            taken[size] += times * int(pattern[k])
        sequence += times
    columns = [[np.array(ranks.get(s, ([], [], []))[c], np.int64) for s in range(room + 1)] for c in range(3)]
    return Plan(cut, step, *columns, sequence)


def plan(wholes: int, rests: dict[int, int], length: int = LENGTH) -> Plan:
    """Choose patterns for ``wholes`` full sequences and a histogram of the shorter rests of documents."""
    needed = wholes * length + sum(k * n for k, n in rests.items())
    cut, found = length, None
    while cut >= max(1, length // SHORTEST_CUT):
        new = _plan_at(cut, wholes, rests, length)
        if found is None or new.sequences < found.sequences:
            found = new
        if found.sequences * length - needed <= max(length, PADDING * needed):
            break
        cut //= 2
    return found


# -- packing
@dataclass
class Packed:
    """``tokens`` as from :func:`tokens`; ``pieces`` says where each stretch of them lies."""

    tokens: DataFrame
    pieces: DataFrame
    length: int

    def sequences(self, padding_id: int = 0) -> DataFrame:
        """The sequences themselves: ``sequence_id`` and ``ids``, padded unless their size is a power of two."""
        length = self.length
        width = F.when(F.octet_length("ids") == 2 * F.col("doc_tokens"), 2).otherwise(4)
        parts = self.pieces.join(self.tokens.select("row", "ids"), "row").select(
            "sequence_id", "offset", width.alias("width"),
            F.substring("ids", F.col("start") * width + 1, F.col("length") * width).alias("ids"))

        def join(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("offset")
            ids = np.concatenate([np.frombuffer(x, f"<u{w}") for x, w in zip(rows["ids"], rows["width"])]).astype(np.int64)
            missing = 0 if len(ids) & (len(ids) - 1) == 0 else length - len(ids)
            return pd.DataFrame({"sequence_id": rows["sequence_id"].iloc[:1],
                                 "ids": [np.pad(ids, (0, missing), constant_values=padding_id)]})

        return parts.groupBy("sequence_id").applyInPandas(join, "sequence_id long, ids array<long>")


def _pieces(found: DataFrame, cut: int, length: int, step: int) -> DataFrame:
    """Cut documents: full sequences first, then pieces of ``cut`` tokens, then the rest."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, doc, n, ids in zip(batch["row"], batch["doc_id"], batch["doc_tokens"], batch["ids"]):
                ids = np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4")
                full = n - n % length
                starts = [*range(0, full, length), *range(full, n, cut)]
                for start, end in zip(starts, [*starts[1:], n]):
                    out.append((row, doc, start, end - start, zlib.crc32(ids[start:end]), n, -(-(end - start) // step)))
            yield pd.DataFrame(out, columns=names).astype({"doc_id": batch["doc_id"].dtype})

    kind = found.schema["doc_id"].dataType.simpleString()
    names = ["row", "doc_id", "start", "length", "ids_crc32", "doc_tokens", "size"]
    return found.mapInPandas(split, f"row long, doc_id {kind}, start long, length long, ids_crc32 long, "
                                    "doc_tokens long, size int")


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each size from 0, in groups of bounded size whose counts are then summed up."""
    groups = max(1, total // RANKED_TOGETHER)
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("row", "start"), F.lit(groups)))
    counts = grouped.groupBy("size", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("size").orderBy("part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("size", "part").orderBy("row", "start")) - 1
    return grouped.withColumn("within", within).join(counts.select("size", "part", before.alias("before")), [
        "size", "part"]).withColumn("rank", F.col("before") + F.col("within")).drop("part", "within", "before")


def pack(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
         length: int = LENGTH) -> Packed:
    """Encode and pack all documents.

    ``pieces`` has ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset, row``: the piece's place in its document, the checksum of its ids as
    32-bit integers, and its place in its sequence.  Pieces of a sequence follow
    each other without gaps.
    """
    found = stored(tokens(docs, tokenizer, end_id, doc_id, text), "tokens")
    histogram = found.groupBy((F.col("doc_tokens") % length).alias("rest")).agg(
        F.count("*").alias("n"), F.sum(F.floor(F.col("doc_tokens") / length)).alias("wholes")).collect()
    chosen = plan(sum(r["wholes"] for r in histogram), {r["rest"]: r["n"] for r in histogram if r["rest"]}, length)
    pieces = stored(_pieces(found, chosen.cut, length, chosen.step), "pieces")
    sent = SparkSession.active().sparkContext.broadcast(chosen)

    @F.pandas_udf("long")
    def sequence(size: pd.Series, rank: pd.Series) -> pd.Series:
        return pd.Series(sent.value.sequence(size.to_numpy(), rank.to_numpy()))

    placed = _ranked(pieces, pieces.count()).withColumn("sequence_id", sequence("size", "rank"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset")
    return Packed(found, placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", offset,
                                       "row"), length)
