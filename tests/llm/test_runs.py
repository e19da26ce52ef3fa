"""Periodic runs against trying every period at every word."""

import random

import numpy as np

from hotcube.llm.runs import periodic_runs, runs


def brute_force(words):
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def repetitive(rng, most):
    words = []
    while len(words) < most:
        block = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 6))]
        words += (block * 8)[:rng.randint(1, 8 * len(block))]
    return words


def test_runs_equal_trying_all_periods():
    rng, total = random.Random(2), 0
    for _ in range(1500):
        words = repetitive(rng, rng.randint(0, 70))
        wanted = brute_force(words)
        total += len(wanted)
        assert runs(np.array(words, np.int64)) == wanted
    assert total > 1000


def test_long_texts():
    assert runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]
    block = np.random.default_rng(3).integers(0, 50, 30_000)
    assert runs(np.r_[99, np.tile(block, 5), 98]) == [(1, 150_000, 30_000)]


def test_texts_lose_all_but_the_first_period(spark):
    rng = random.Random(4)
    words = ["ab", "\u00e9", "A.", "\xa0", "\u00e9.", "b"]
    rows = [(k, rng.choice([" ", "\n", " \t"]).join(words[w] for w in repetitive(rng, 30))) for k in range(80)]
    rows += [(100, None), (101, ""), (102, " \x0b "), (103, "so so so so so so"), (103, "so so so so so so"), (None, "one")]
    docs = spark.createDataFrame(rows, "runs long, text string").repartition(3)
    found = docs.select("runs", "text", periodic_runs(docs["text"]).alias("found")).select("runs", "text", "found.*").collect()
    assert len(found) == len(rows)
    for key, text, n_words, here, collapsed in found:
        words = (text or "").encode().split()
        wanted = brute_force(words)
        gone = {k for start, length, period in wanted for k in range(start + period, start + length)}
        assert (n_words, [tuple(r) for r in here]) == (len(words), wanted)
        assert collapsed == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
    assert docs.limit(0).select(periodic_runs(docs["text"])).count() == 0
