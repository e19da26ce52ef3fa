r"""Chat formatting that writes the turns shared by several conversations once.

Conversations that begin with the same turns share a branch of a prefix tree.
The tree is written depth-first: each different turn once, with the position it
has in its conversations and the stretches of the stream that it may attend to,
which are its ancestors.  A model trained on the stream sees every conversation
as if it stood alone.

Each turn reads ``### role: text</turn>`` and a line end.  Where a text holds
such a control string, or a backslash, a backslash is put before it.

Large trees are written in several parts, each with its own stream, so that a
first turn shared by very many conversations is not the work of one task.  Parts
end between conversations and repeat the turns that lead to the next one.
Conversations are put in order by digests of their turns; texts stay in rows of
their own and are streamed.  A conversation's digests are one value of up to 2 GB,
with 32 bytes for each turn, so it may have some 60 million turns.

Edge cases: a null role or text is empty.  Turns are ordered by number, then by
role and text; those without a number come last.  Repeated rows are repeated
turns.  A null conversation id is one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotcube.llm.scratch import stored

LEARNED_ROLE = "assistant"
#: Turns after which a part of the stream ends, at the next conversation.
TURNS_PER_PART = 4096
#: Characters of a turn's digest, which identifies it, in hexadecimal.
DIGEST = 32

_CONTROL = re.compile(r"\\|###|</turn>")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

SEGMENTS = ("part long, place long, depth long, conv_id {}, start long, length long, position long, "
            "learn_from long, learn_to long, attends array<struct<start:long,end:long>>, text string")


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where its text starts and ends."""
    head = f"### {_CONTROL.sub(r'\\\g<0>', role).replace(':', r'\:')}: "
    body = _CONTROL.sub(r"\\\g<0>", text)
    return f"{head}{body}</turn>\n", len(head), len(head) + len(body)


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    return tuple(_ESCAPED.sub(r"\1", part) for part in _TURN.fullmatch(formatted).groups())


def _shared_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For conversations in tree order, how many first turns each shares with the one before it, and its part."""
    part, place, turns, before = TaskContext.get().partitionId() << 32, 0, 0, ""
    for batch in batches:
        out = []
        for conversation, path in zip(batch["conversation"], batch["path"]):
            if turns >= TURNS_PER_PART:
                part, place, turns, before = part + 1, 0, 0, ""
            size, shared = len(path) // DIGEST, 0
            if path == before:
                shared = size
            else:
                while before[shared * DIGEST:(shared + 1) * DIGEST] == path[shared * DIGEST:(shared + 1) * DIGEST] != "":
                    shared += 1
            out.append((conversation, part, place, shared, size))
            place, turns, before = place + 1, turns + size - shared, path
        yield pd.DataFrame(out, columns=["conversation", "part", "member", "shared", "turns"])


def _written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Write each part's turns in tree order, keeping only the path to the current turn."""
    part, place, end = None, 0, 0
    path: list[tuple[int, tuple]] = []  # by depth: next position, and stretches up to and with that turn
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.part != part:
                part, place, end, path = row.part, 0, 0, []
            del path[row.at:]
            position, seen = path[-1] if path else (0, ())
            stretches = [{"start": s, "end": e} for s, e in seen]
            if row.last:
                out.append((part, place, row.at, row.conv_id, end, 0, position, 0, 0, stretches, None))
            else:
                text, first, last = format_turn(row.role, row.text)
                learned = (first, last) if row.role == LEARNED_ROLE else (0, 0)
                out.append((part, place, row.at, None, end, len(text), position, *learned, stretches, text))
                joined = seen and seen[-1][1] == end
                seen = (*seen[:-1], (seen[-1][0], end + len(text))) if joined else (*seen, (end, end + len(text)))
                end += len(text)
                path.append((position + len(text), seen))
            place += 1
        made = pd.DataFrame(out, columns=["part", "place", "depth", "conv_id", "start", "length", "position", "learn_from",
                                          "learn_to", "attends", "text"])
        yield made.astype({"conv_id": "Int64"}) if batch["conv_id"].dtype.kind in "if" else made


def prefix_trees(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """The formatted stream: one row per written turn, and one where each conversation ends.

    A turn's row has its ``text``, its ``start`` and ``length`` in the stream of
    its ``part``, the ``position`` id of its first character, the characters to
    learn from (``learn_from`` to ``learn_to`` within the text) and the stretches
    of the stream it ``attends`` to.  A row with a ``conv_id`` ends that
    conversation, which is all that the row attends to.  Offsets are in characters.
    """
    kind = turns.schema[conv_id].dataType.simpleString()
    plain = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                         F.coalesce(text, F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    digest = F.substring(F.sha2(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"), 256), 1, DIGEST)
    rows = stored(plain.withColumn("at", F.row_number().over(order).cast("long") - 1).withColumn("digest", digest), "turns")
    # A conversation is known by one text from here on, so that a missing id is a key like any other.
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conversation")
    listed = F.array_sort(F.collect_list(F.struct("at", "digest")))
    paths = rows.groupBy(key).agg(F.array_join(F.transform(listed, lambda x: x["digest"]), "").alias("path"))
    members = stored(
        paths.repartitionByRange("path", "conversation").sortWithinPartitions("path", "conversation")
        .mapInPandas(_shared_turns, "conversation string, part long, member long, shared long, turns long"), "members")
    new = rows.withColumn("conversation", key).join(members, "conversation").where("at >= shared or at = 0")
    columns = ["part", "member", "at", "conv_id", "role", "text", "last"]
    written = new.where("at >= shared").withColumn("last", F.lit(False)).select(columns)
    ends = new.where("at = 0").select("part", "member", F.col("turns").alias("at"), "conv_id", F.lit("").alias("role"),
                                      F.lit("").alias("text"), F.lit(True).alias("last"))
    return (written.unionByName(ends).repartition("part").sortWithinPartitions("part", "member", "at")
            .mapInPandas(_written, SEGMENTS.format(kind)))


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part, path = None, []
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.part != part:
                part, path = row.part, []
            del path[row.depth:]
            turns, learned, n_learned, size = path[-1] if path else (hashlib.sha256(), hashlib.sha256(), 0, 0)
            if row.text is None:
                out.append((row.conv_id, row.depth, turns.hexdigest(), n_learned, learned.hexdigest(), size))
                continue
            role, text = parse_turn(row.text)
            turns, learned = turns.copy(), learned.copy()
            turns.update(f"{role}\n{text}\n".encode())
            under_mask = _ESCAPED.sub(r"\1", row.text[row.learn_from:row.learn_to])
            learned.update(under_mask.encode())
            path.append((turns, learned, n_learned + len(under_mask), size + len(row.text)))
        made = pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
        yield made.astype({"conv_id": "Int64"}) if batch["conv_id"].dtype.kind in "if" else made


def read_conversations(stream: DataFrame) -> DataFrame:
    """Read every conversation back from the stream: digests and sizes of its turns and of what is learned from."""
    kind = stream.schema["conv_id"].dataType.simpleString()
    return (stream.select("part", "place", "depth", "conv_id", "learn_from", "learn_to", "text").repartition("part")
            .sortWithinPartitions("part", "place").mapInPandas(
        _read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
