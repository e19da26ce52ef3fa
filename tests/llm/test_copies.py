"""Exact and near copies against comparing all texts and all fingerprints."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from hotcube.llm.components import connected
from hotcube.llm.exact import exact_copies
from hotcube.llm.simhash import _forest, fingerprint, near_copies


def components(nodes, linked):
    """Smallest reachable node of each, by repeated passes."""
    root, changed = {n: n for n in nodes}, True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("block_chars", [1, 3, 4096])
def test_exact_copies_equal_comparing_texts(spark, block_chars):
    rng = random.Random(6)
    rows = [(k, "".join(rng.choices(["ab", "a", "b", " ", "\n", "é", "\xa0"], k=rng.randint(0, 7)))) for k in range(120)]
    rows += [(500, None), (501, " \t\r\n\x0b\x0c"), (502, "x" * 40_000 if block_chars > 1 else "x" * 300), (503, "ab" * 20),
             (504, "a b" * 10 + "ab" * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in exact_copies(docs, block_chars=block_chars).collect()}
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", text or ""), []).append((-len(text or ""), doc))
    assert len(found) == len(rows)
    for text, members in groups.items():
        for _, doc in members:
            r = found[doc]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (min(members)[1], len(members), doc == min(members)[1])
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_and_missing_ids_are_copies(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, "b"), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("text", "body")
    found = exact_copies(docs, text="body").collect()
    assert sorted((r["group_size"], r["kept"]) for r in found) == [(1, True), (1, True), (3, False), (3, False), (3, True)]
    assert exact_copies(docs.limit(0), text="body").count() == 0


def test_fingerprints_follow_their_definition():
    for text in ("", "one", "two words", "Aa bB\tcc dd  ee", "é È x y z x y z", "a " * 1000):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode()) == wanted
    assert fingerprint(None) == 0


def test_near_copies_equal_comparing_all_fingerprints(spark):
    rng = random.Random(7)
    base = [" ".join(f"w{rng.randint(0, 400)}" for _ in range(300)) for _ in range(12)]
    rows = []
    for k in range(300):
        words = rng.choice(base).split()
        for _ in range(rng.randint(0, 12)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((k, " ".join(words)))
    rows += [(700, None), (699, " "), (5, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = near_copies(docs).collect()
    prints = {d: fingerprint(t.encode() if t else None) for d, t in rows}
    ids = sorted(prints)
    close = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    root = components(ids, close)
    assert len(found) == len(rows) and len(close) > 100
    assert {r["doc_id"]: r["component_id"] for r in found} == root
    assert all(r["fingerprint"] % (1 << 64) == prints[r["doc_id"]] for r in found)
    assert near_copies(docs.limit(0)).count() == 0


def test_forests_connect_what_all_links_connect():
    rng = np.random.default_rng(8)
    for _ in range(50):
        members = np.unique(rng.integers(0, 1 << 12, 60))
        links = [(int(a), int(b)) for x, y in _forest(members, 2) for a, b in zip(x, y)]
        everything = [(int(a), int(b)) for a in members for b in members if a < b and int(a ^ b).bit_count() <= 2]
        assert components(members.tolist(), links) == components(members.tolist(), everything)
        assert len(links) < len(members)


def test_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(200)] + [(1000, k) for k in range(1001, 1400)] + [(5000, 5000), (7, 3)]
    found = {r["node"]: r["root"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == components({x for link in links[:-2] for x in link}, links[:-2])
