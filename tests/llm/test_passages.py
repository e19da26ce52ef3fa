"""Shared passages: planted ones are found where they lie, and unrelated texts share none."""

import random

import numpy as np

from hotcube.llm.passages import chains, edit_distance, passages, reach, shared_passages

rng = random.Random(9)
text = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]


def table_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance_equals_the_full_table():
    for _ in range(2000):
        a, b = ([rng.randint(0, 3) for _ in range(rng.randint(0, 12))] for _ in range(2))
        assert edit_distance(np.array(a), np.array(b)) == table_distance(a, b)


def test_chains_keep_the_order_of_both_texts():
    here, there = [0, 7, 14, 21, 28, 400], [50, 57, 3, 64, 71, 90]
    assert list(chains(here, there)) == [[(0, 50), (7, 57), (21, 64), (28, 71)]]
    assert sorted(chains([0, 5, 100, 105], [100, 105, 0, 5])) == [[(0, 100), (5, 105)], [(100, 0), (105, 5)]]


def test_other_text_between_two_passages_costs_neither():
    made = np.random.default_rng(3)
    other = lambda n: made.integers(0, 1 << 16, n).astype("<u2")
    for size in (60, 100, 200):
        for between in (30, 50, 80, 120, 200, 400):
            one, two = other(size), other(size)
            a, b = (np.concatenate([other(20), one, other(between), two, other(20)]) for _ in range(2))
            covered = {k for start, end, *_ in passages(a, b) for k in range(start, end)}
            assert covered >= {*range(20, 20 + size), *range(20 + size + between, 20 + 2 * size + between)}, (size, between)


def test_planted_passages_are_found(spark):
    exact, fuzzy, changed = text(60), text(120), None
    changed = [w if k % 17 else "other" for k, w in enumerate(fuzzy)]
    rows = [(k, [*text(80), *exact, *text(30)]) for k in range(40)]
    rows += [(100, [*text(50), *fuzzy, *text(50)]), (101, [*text(10), *changed, *text(90)])]
    rows += [(200 + k, text(300)) for k in range(20)]
    rows = [(d, " ".join(t)) for d, t in rows] + [(300, None), (301, ""), (302, "too short"), (303, "the " * 2000)]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    one = [r for r in found if r["doc_id"] < 100]
    assert len(one) == 39 and all((r["start"], r["end"], r["similarity"]) == (80, 140, 1.0) for r in one)
    assert {r["source_id"] for r in one} | {r["doc_id"] for r in one} == set(range(40))
    two = [r for r in found if r["doc_id"] >= 100]
    assert [(r["doc_id"], r["source_id"]) for r in two] == [(101, 100)]
    assert two[0]["start"] <= 16 and two[0]["end"] >= 124 and 0.9 < two[0]["similarity"] < 1


def changed(words, part):
    """The words with a part of them replaced, left out or followed by another one, at random places."""
    out = list(words)
    for k in sorted(rng.sample(range(len(words)), round(part * len(words))), reverse=True):
        out[k:k + 1] = rng.choice([text(1), text(1), [], [out[k], *text(1)]])
    return out


def test_most_changed_passages_are_found(spark):
    rows, planted = [], {}
    for k in range(300):
        size, part = rng.randint(60, 200), rng.uniform(0.05, 0.2)
        one = text(size)
        other = changed(one, part)
        if 1 - table_distance(one, other) / max(len(one), len(other)) >= 0.8:
            planted[2 * k + 1] = 2 * k
        rows += [(2 * k, [*text(60), *one, *text(60)]), (2 * k + 1, [*text(30), *other, *text(90)])]
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in rows], "doc_id long, text string").coalesce(1)
    found = shared_passages(docs).collect()
    pairs = {(r["doc_id"], r["source_id"]) for r in found}
    assert all(d == s + 1 and s % 2 == 0 for d, s in pairs) and all(r["similarity"] >= 0.8 for r in found)
    assert len(planted) > 250 and len(pairs & set(planted.items())) >= 0.95 * len(planted)


def test_a_text_goes_on_over_single_changes():
    a = np.arange(100, dtype="<u2")
    other = lambda n: np.arange(1000, 1000 + n, dtype="<u2")
    assert reach(a, a) == (100, 100) and reach(a, other(90)) == (0, 0) and reach(a[:0], a) == (0, 0)
    assert reach(a, np.r_[a[:30], other(1), a[31:60], other(50)]) == (60, 60)
    assert reach(a, np.r_[a[:30], a[31:60], other(50)]) == (60, 59)
    assert reach(a, np.r_[a[:30], other(2), a[30:60], other(50)]) == (60, 62)
    assert reach(a, np.r_[a[:30], other(1), a[31:60]], 1.0) == (30, 30)


def test_a_passage_made_of_two_earlier_parts(spark):
    first, second = text(30), text(30)
    rows = [(0, [*text(40), *first]), (1, [*text(40), *second]), (2, [*text(9), *first, *second]), (3, [*first, *second, *text(9)])]
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in rows], "doc_id long, text string").coalesce(1)
    found = shared_passages(docs).collect()
    assert all(r["similarity"] >= 0.8 for r in found)
    assert [(r["doc_id"], r["source_id"], r["start"], r["end"]) for r in found] == [(3, 2, 0, 60)]


def test_empty_table(spark):
    assert shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
