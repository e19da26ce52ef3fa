"""Token counts after edits against encoding the edited text as a whole."""

import random

from pyspark.sql import functions as F

from hotcube.llm import token_counts
from hotcube.llm.queries import byte_ranks
from hotcube.llm.token_counts import SegmentTree, encoding, recounted, segments, token_segments

PARTS = ["a", "b c", " ", "  ", "\n", "'s", "1", "don't ", "é", ".\n", "x", " yz"]


def count(text):
    return len(encoding(byte_ranks()).encode_ordinary(text))


def test_edits_give_the_counts_of_the_whole_text(monkeypatch):
    monkeypatch.setattr(token_counts, "SEGMENT", 6)
    rng = random.Random(10)
    draw = lambda most: "".join(rng.choices(PARTS, k=rng.randint(0, most)))
    for _ in range(3000):
        text = draw(25)
        cut = segments(text)
        tree = SegmentTree(cut, list(map(count, cut)), count)
        assert "".join(cut) == text and tree.tokens[1] == count(text)
        for _ in range(4):
            start = rng.randint(0, len(text) + 2)
            end, new = start + rng.randint(0, 9), draw(4)
            text = text[:start] + new + text[end:]
            tree.replace(start, end, new)
            assert "".join(tree.texts) == text and (tree.tokens[1], tree.chars[1]) == (count(text), len(text))


def test_small_edits_encode_little(spark):
    long = "A sentence that goes on. " * 4000
    edits = "array<struct<start:int,end:int,text:string>>"
    rows = [(1, long, [(50_000, 50_010, "NEW")]), (2, None, [(3, 9, "new")]), (3, "kept", None), (4, "gone", [(0, None, None), None]),
            (5, "cut", [(0, 3, None)])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {edits}")
    kept = docs.withColumn("kept", token_segments(F.col("text"), byte_ranks()))
    found = [r["n"] for r in kept.select(recounted(F.col("text"), F.col("kept"), F.col("edits"), byte_ranks()).alias("n")).collect()]
    assert found[0]["n_tokens_after"] == count(long[:50_000] + "NEW" + long[50_010:]) and found[0]["n_chars_encoded"] < 2000
    assert [(r["n_tokens"], r["n_tokens_after"]) for r in found[1:]] == [
        (0, count("new")), (count("kept"),) * 2, (count("gone"),) * 2, (count("cut"), 0)]
    assert kept.limit(0).select(recounted(F.col("text"), F.col("kept"), F.col("edits"), byte_ranks())).count() == 0
