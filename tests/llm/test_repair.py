"""Conversation repair against trying all edits, on made-up conversations."""

import hashlib
import random
from functools import cache

from hotcube.llm.repair import audits, cheapest_edits, digests, repaired

BLANKS = " \t\n\x0b\f\r"


def least(rows):
    """Cost, audit and repaired turns, by trying all edits of ``(initial, fault, role, text)`` rows."""

    @cache
    def rest(at, last, inserted):
        ways = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        then = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[then]
        if inserted < 2:
            ways += [(2 + c, "I" + s, (name + ":", *t)) for c, s, t in [rest(at, then, inserted + 1)] if c < 10 ** 6]
        if at < len(rows):
            initial, fault, role, text = rows[at]
            more = fault == "truncated"
            ways += [(3 + c, "D" + s, t) for c, s, t in [rest(at + 1, last, 0)]]
            if fault not in ("blank", "duplicate"):
                ways += [(2 + more + c, "R" + s, (f"{name}:{text}", *t)) for c, s, t in [rest(at + 1, then, 0)]]
                if initial == then or (initial == "s" and last == ""):
                    ways += [(more + c, "K" + s, (f"{role}:{text}", *t)) for c, s, t in [rest(at + 1, initial, 0)]]
        return min(ways, default=(10 ** 6, "", ()))

    return rest(0, "", 0)


def expected(rows):
    """What is wrong with one conversation's ``(turn, role, text)`` rows, and how it is repaired."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, marked = set(), []
    for _, role, text in rows:
        bare = text.strip(BLANKS)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role[:1], fault, role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    faults = [sum(m[1] == f for m in marked) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    cost, audit, texts = least(tuple(marked))
    return gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(texts).encode()).hexdigest()


def test_repairs_equal_trying_all_edits(spark):
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Well", "Why? ", "", " \n", None, "é", "Ends.\x85"]
    talks = {k: [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool", "", None]),
                  rng.choice(texts) if rng.random() < 0.5 else f"Turn {rng.random()}.") for _ in range(rng.randint(1, 9))]
             for k in range(400)}
    rows = [(k, *r) for k, talk in talks.items() for r in talk]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = audits(turns)
    sums = {r["conv_id"]: r["sha256"] for r in digests(repaired(turns, found)).collect()}
    got = {r[0]: (*r[1:], sums.get(r[0], hashlib.sha256(b"").hexdigest())) for r in found.collect()}
    assert got == {k: expected(talk) for k, talk in talks.items()}
    assert len({r[6] for r in got.values()}) > 50


def test_repeated_rows_missing_ids_and_other_names(spark):
    rows = [(None, 1, "user", "Hi."), (None, 1, "user", "Hi."), (None, 2, "assistant", "Ho.")]
    turns = spark.createDataFrame(rows, "text string, place long, turn string, conv_id string")
    names = dict(conv_id="text", turn="place", role="turn", text="conv_id")
    found = audits(turns, **names)
    assert [tuple(r) for r in found.collect()] == [(None, 0, 0, 1, 0, 1, 3, "KDK")]
    assert [(r["role"], r["text"]) for r in repaired(turns, found, **names).collect()] == [("user", "Hi."), ("assistant", "Ho.")]
    assert audits(turns.limit(0), **names).count() == 0


def test_long_conversations():
    for n in (0, 1, 30_000):
        assert cheapest_edits("u a " * n) == (0, "KK" * n)
        assert cheapest_edits("u u " * n) == (2 * n, "KR" * n)
