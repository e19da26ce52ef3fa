"""Repairing the structure of conversations with the cheapest edits.

A conversation should be a system turn, if any, and then pairs of a user and an
assistant turn.  Faulty ones are repaired turn by turn: a turn is kept, given the
other role or deleted, and empty turns are inserted where one is missing.

All ways to do so form a lattice whose nodes say how many turns have been read
and which role came last.  Two searches by Dijkstra's method run towards each
other, from the start and from the end, and go on until every crossing with the
least cost is known.  Of all cheapest repairs the one whose edits come first in
the alphabet is taken, so the result is always the same.

Blank and repeated turns must go.  Turns that break off (the last character does
not end a sentence) may stay at a price.

Only a few characters per turn are gathered for the search: a conversation may
have millions of turns.  Texts are streamed past the edits and never gathered.

Edge cases: a null role or text counts as one space, so such a turn is blank or
needs another role.  Turns without a number come first; rows that share a number
are taken by role, then by text.  Roles are known by their first letter, and an
empty role has none.  Rows without a conversation id form one conversation.  An
empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What edits cost, by the initial they have in an audit, and what it costs to let a turn that breaks off stay.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
BROKEN_OFF = 1
ROLES = {"u": "user", "a": "assistant"}

#: What came last: nothing (0), a system (1), user (2) or assistant turn (3).  The role that must follow, and what is last then.
_NEXT = {0: ("u", 2), 1: ("u", 2), 2: ("a", 3), 3: ("u", 2)}
_SYSTEM = (0, 1)


def _steps(marks: str, at: int, last: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible at a node: ``edit, cost, turns read then, last role then``, in the order of their initials."""
    role, then = _NEXT[last]
    here = at < len(marks) // 2
    if here:
        yield "D", COSTS["D"], at + 1, last
    yield "I", COSTS["I"], at, then
    if here:
        initial, fault = marks[2 * at:2 * at + 2]
        if fault in " t":
            more = BROKEN_OFF * (fault == "t")
            if initial == role:
                yield "K", COSTS["K"] + more, at + 1, then
            elif initial == "s" and last == _SYSTEM[0]:
                yield "K", COSTS["K"] + more, at + 1, _SYSTEM[1]
            yield "R", COSTS["R"] + more, at + 1, then


def _steps_back(marks: str, at: int, last: int) -> Iterator[tuple[int, int, int]]:
    """``cost, turns read before, last role before`` of all edits that lead to a node."""
    for before in range(4):
        for earlier in (at - 1, at):
            if earlier >= 0:
                yield from ((cost, earlier, before) for _, cost, *node in _steps(marks, earlier, before) if node == [at, last])


@lru_cache(maxsize=100_000)
def cheapest_edits(marks: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair.

    ``marks`` has two characters per turn: the initial of its role, and ``b`` if it
    is blank, ``d`` if it repeats an earlier turn, ``t`` if it breaks off, else a space.
    """
    end = len(marks) // 2
    spent, ahead = {(0, 0): 0}, {(end, 0): 0, (end, 3): 0}
    forward, reverse = [(0, 0, 0)], [(0, end, 0), (0, end, 3)]
    best = 0 if (0, 0) in ahead else 10 ** 18
    while forward and reverse and forward[0][0] + reverse[0][0] <= best:
        onward = forward[0][0] <= reverse[0][0]
        heap, known, others = (forward, spent, ahead) if onward else (reverse, ahead, spent)
        so_far, *node = heappop(heap)
        if so_far > known[tuple(node)]:
            continue
        found = (s[1:] for s in _steps(marks, *node)) if onward else _steps_back(marks, *node)
        for cost, *to in found:
            to, total = tuple(to), so_far + cost
            if total < known.get(to, total + 1):
                known[to] = total
                heappush(heap, (total, *to))
            best = min(best, total + others.get(to, best))
    # the crossings with the least cost, and from there back to the start: what is still to be paid at each node
    still = {node: ahead[node] for node, cost in spent.items() if cost + ahead.get(node, best + 1) == best}
    queue = list(still)
    while queue:
        node = queue.pop()
        for cost, *before in _steps_back(marks, *node):
            before = tuple(before)
            if before not in still and spent.get(before, best + 1) + cost + still[node] == best:
                still[before] = cost + still[node]
                queue.append(before)
    audit, at, last, left = [], 0, 0, best
    while at < end or left:
        for edit, cost, *to in _steps(marks, at, last):
            if cost + still.get(tuple(to), ahead.get(tuple(to), best + 1)) == left:
                audit.append(edit)
                (at, last), left = to, left - cost
                break
    return best, "".join(audit)


def _filled(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns under fixed names, and what puts them in order."""
    whole = F.coalesce(F.col(text), F.lit(" "))
    return turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit(" ")).alias("role"), whole.alias("text"),
                        F.substring(whole, 1, 50).alias("opening"), F.md5(whole.cast("binary")).alias("digest"))


ORDER = ["turn", "role", "opening", "digest"]


def _fault(text: Column) -> Column:
    ending = F.right(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), F.lit(1))
    return F.when(ending == "", "b").when(ending.isin(*".!?"), " ").otherwise("t")


def audits(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, and the cheapest repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault, ``illegal`` neighbours whose roles
    may not follow each other.  ``audit`` has the initials of the edits in order:
    keep, rerole, delete, insert.
    """
    by_turn = Window.partitionBy("conv_id").orderBy(*ORDER)
    rows = _filled(turns, conv_id, turn, role, text)
    light = rows.select("conv_id", *ORDER, _fault(F.col("text")).alias("fault"),
                        F.substring("role", 1, 1).alias("initial"))
    placed = light.withColumns({"place": F.row_number().over(by_turn), "before": F.lag("initial").over(by_turn),
                                "turn_before": F.lag("turn").over(by_turn)})
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place")) > 1
    marked = placed.withColumn("fault", F.when((F.col("fault") != "b") & repeated, "d").otherwise(F.col("fault")))
    number = lambda condition: F.coalesce(F.count_if(condition), F.lit(0)).cast("long")
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    mark = F.struct("place", F.concat(F.rpad("initial", 1, " "), "fault").alias("mark"))
    found = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn), F.lit(0)).cast("long").alias("gaps"),
        *(number(F.col("fault") == k).alias(name) for k, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))),
        number((F.col("place") > 1) & ~F.concat("before", "initial").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(mark)), lambda m: m["mark"]), "").alias("marks"))

    @F.pandas_udf("cost long, audit string")
    def repair(marks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cheapest_edits(m) for m in marks], columns=["cost", "audit"])

    return found.withColumn("repair", repair("marks")).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit")


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply edits to turns; each conversation's audit comes before its turns."""
    audit, at, last, place = "", 0, 0, 0

    def inserted(conv_id: str | None) -> Iterator[tuple]:
        nonlocal at, last, place
        while audit[at:at + 1] == "I":
            role, last = _NEXT[last]
            at, place = at + 1, place + 1
            yield conv_id, place, ROLES[role], "", "I"

    for batch in batches:
        out = []
        for conv_id, is_turn, role, text in zip(batch["conv_id"], batch["is_turn"], batch["role"], batch["text"]):
            if not is_turn:
                audit, at, last, place = text, 0, 0, 0
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    next_role, then = _NEXT[last]
                    last = _SYSTEM[1] if edit == "K" and role[:1] == "s" else then
                    place += 1
                    out.append((conv_id, place, role if edit == "K" else ROLES[next_role], text, edit))
            out.extend(inserted(conv_id))
        yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text", "edit"])


def repaired(turns: DataFrame, found: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
             text: str = "text") -> DataFrame:
    """The repaired turns: ``conv_id, place, role, text, edit``; places count from 1.

    ``found`` comes from :func:`audits` over the same turns.  Rows of a conversation
    follow each other in order within one partition.
    """
    rows = _filled(turns, conv_id, turn, role, text).withColumn("is_turn", F.lit(True))
    plans = found.select("conv_id", F.lit(False).alias("is_turn"), F.col("audit").alias("text"))
    ordered = rows.unionByName(plans, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", "is_turn", *ORDER)
    kind = turns.schema[conv_id].dataType
    return ordered.select(F.col("conv_id").cast("string"), "is_turn", "role", "text").mapInPandas(
        _edited, "conv_id string, place long, role string, text string, edit string").withColumn(
        "conv_id", F.col("conv_id").cast(kind))


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    now, digest = None, hashlib.sha256()
    for batch in batches:
        out = []
        for conv_id, place, role, text in zip(batch["conv_id"], batch["place"], batch["role"], batch["text"]):
            if place == 1:
                if now is not None:
                    out.append((*now, digest.hexdigest()))
                now, digest = (conv_id,), hashlib.sha256(f"{role}:{text}".encode())
            else:
                digest.update(f"\n{role}:{text}".encode())
        yield pd.DataFrame(out, columns=["conv_id", "sha256"])
    if now is not None:
        yield pd.DataFrame([(*now, digest.hexdigest())], columns=["conv_id", "sha256"])


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each repaired conversation as lines of ``role:text``; needs the result of :func:`repaired`."""
    kind = turns.schema["conv_id"].dataType
    return turns.select(F.col("conv_id").cast("string"), "place", "role", "text").mapInPandas(
        _hashed, "conv_id string, sha256 string").withColumn("conv_id", F.col("conv_id").cast(kind))
