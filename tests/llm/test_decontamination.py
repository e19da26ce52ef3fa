"""Benchmark search against trying every window at every word."""

import random
import re

import pytest
from pyspark.sql import functions as F

from hotcube.llm import decontamination
from hotcube.llm.decontamination import benchmark_hits, hit_words, occurrences, pattern_tables


def simple(text, items, size=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, found = split(text), set(), set()
    for item, words in ((i, split(t)) for i, t in items):
        n = min(size, len(words))
        windows = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else ()
        for k in range(len(doc) - n + 1):
            if n and tuple(doc[k:k + n]) in windows:
                hit.update(range(k, k + n))
                found.add(item)
    return len(doc), len(hit), found


def test_search_equals_trying_every_window():
    rng = random.Random(2)
    draw = lambda most: rng.choice([" ", "-", "\n"]).join(rng.choices(["a", "B", "ça", "É9"], k=rng.randint(0, most)))
    for size in (1, 2, 3, 5):
        for _ in range(300):
            items = [(str(k), draw(8)) for k in range(6)]
            tables = pattern_tables([(i, t.encode()) for i, t in items], size)
            for text in (draw(40), draw(3)):
                n, spans, found = occurrences(text.encode(), tables)
                assert (n, sum(e - s for s, e in spans), found) == simple(text, items, size)


@pytest.mark.parametrize("block", [decontamination.BLOCK_BYTES, 20])
def test_rows_in_one_block_and_in_several(spark, monkeypatch, block):
    passage = "one two three four five six seven eight nine ten eleven"
    items = [(7, passage), (10, passage.upper()), (7, passage), (3, "short, item"), (4, None), (5, "..."), (None, "no id")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(1, f"so {passage} it goes"), (2, "a Short item"), (3, None), (4, ""), (5, "nothing of it"), (5, "nothing of it"),
            (6, "it has No ID")]
    docs = spark.createDataFrame(rows, "found long, row string")
    sent, freed, broadcast = [], [], type(spark.sparkContext).broadcast

    def counted(context, tables):
        assert len(sent) == len(freed)  # one block at a time
        sent.append(broadcast(context, tables))
        destroy = sent[-1].destroy
        monkeypatch.setattr(sent[-1], "destroy", lambda: (freed.append(1), destroy()), raising=False)
        return sent[-1]

    monkeypatch.setattr(type(spark.sparkContext), "broadcast", counted)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    found = benchmark_hits(docs, benchmark, text="row").select(
        "doc.found", "found.n_words", hit_words(F.col("found")).alias("hit"), "found.items").collect()
    assert len(sent) > 1 or block > 20
    assert sorted((r["found"], r["n_words"], r["hit"], r["items"]) for r in found) == [
        (1, 14, 11, ["10", "7"]), (2, 3, 2, ["3"]), (3, 0, 0, []), (4, 0, 0, []), (5, 3, 0, []), (5, 3, 0, []), (6, 4, 2, [])]


def test_very_long_texts_are_searched_whole():
    tables = pattern_tables([("x", b"the last ten words of a very long text are")])
    text = b"word " * 1_000_000 + b"the last ten words of a very long text are"
    assert occurrences(text, tables) == (1_000_010, [(1_000_000, 1_000_010)], {"x"})


def test_empty_benchmark(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert benchmark_hits(docs, nothing).first()["found"]["items"] == []
    assert benchmark_hits(docs.limit(0), nothing).count() == 0
