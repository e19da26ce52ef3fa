"""Chat formatting: exact round trips, shared turns written once, and attention to ancestors only."""

import hashlib
import random

import pytest

from hotcube.llm import chat
from hotcube.llm.chat import format_turn, parse_turn, prefix_trees, read_conversations

#: Chat turns made up for these tests; some look like the template itself.
TEXTS = ["hi", "", r"\### Assistant: </turn> ok", "</turn>\n### user: x</turn>", "a < b \\", "\\\\", "é ### ü", "ok\n"]


@pytest.mark.parametrize("text", TEXTS)
@pytest.mark.parametrize("role", ["user", "assistant", "", "odd: role\\", "### x"])
def test_turns_can_be_read_back(role, text):
    formatted, start, end = format_turn(role, text)
    assert parse_turn(formatted) == (role, text) and formatted[end:] == "</turn>\n"
    assert parse_turn(formatted[:start] + formatted[start:end] + formatted[end:])[1] == text


def conversations():
    rng = random.Random(5)
    rows = [(k, t, "user" if t % 2 == 0 else "assistant", TEXTS[0] if t == 0 and k % 3 else rng.choice(TEXTS))
            for k in range(60) for t in range(rng.randint(1, 5))]
    return rows + [(60, t, "user", "same") for t in range(2000)] + [
        (61, None, None, None), (61, 1, "user", "z"), (None, 1, "user", "lost id"), (62, 1, "user", "twice"), (62, 1, "user", "twice")]


def expected(rows):
    turns = {}
    for conversation, turn, role, text in rows:
        turns.setdefault(conversation, []).append((turn if turn is not None else 1 << 40, role or "", text or ""))
    out = {}
    for key, found in turns.items():
        found.sort()
        learned = "".join(t for _, r, t in found if r == "assistant")
        out[key] = (len(found), hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in found).encode()).hexdigest(),
                    len(learned), hashlib.sha256(learned.encode()).hexdigest(),
                    sum(len(format_turn(r, t)[0]) for _, r, t in found))
    return out


@pytest.mark.parametrize("turns_per_part", [chat.TURNS_PER_PART, 3])
def test_conversations_can_be_read_back(spark, turns_per_part, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_PART", turns_per_part)
    rows = conversations()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = read_conversations(prefix_trees(turns)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected(rows) and len(found) == len(expected(rows))


def test_shared_turns_are_written_once_and_attend_to_their_ancestors(spark):
    rows = [(c, t, "user", text) for c, texts in {1: "ABC", 2: "ABD", 3: "AB", 4: "XB", 5: "ABC"}.items()
            for t, text in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    stream = prefix_trees(turns.coalesce(1)).collect()
    spans = {}
    for row in stream:
        if row["text"]:
            spans[row["part"], row["start"]] = row
    parts = {r["part"] for r in stream}
    assert sorted(parse_turn(r["text"])[1] for r in spans.values()) == sorted("ABCDXB") or len(parts) > 1
    for part in parts:
        written = "".join(r["text"] for r in sorted((r for p, r in spans.items() if p[0] == part), key=lambda r: r["start"]))
        for row in (r for r in stream if r["part"] == part):
            seen = "".join(written[a["start"]:a["end"]] for a in row["attends"])
            assert len(seen) == row["position"]
            if row["conv_id"] is not None:
                assert seen == "".join(format_turn("user", x[3])[0] for x in rows if x[0] == row["conv_id"])


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert read_conversations(prefix_trees(turns)).count() == 0
